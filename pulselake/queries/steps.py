"""Individual cleaning and curation steps run on full tables, for tracing published values to their source cells."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulselake.datasets import EXPORT_KEY, HEALTH, WORKOUTS, Dataset
from pulselake.operators import curation
from pulselake.operators.cleaning import normalize_headers, extract_required_cells
from pulselake.operators.exports import current_exports
from pulselake.plans.lake import Lake
from pulselake.plans.loading import import_history
from pulselake.queries import DEFAULT_RUN_DATE
from pulselake.sources.partitioned import day_partition
from pulselake.sources.tables import EXPORT_FILES, HEALTH_READINGS, WORKOUT_SESSIONS


def _selected_cells(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    exports_df = current_exports(EXPORT_FILES.read(spark, data_dir), dataset)
    lineage_columns = (*EXPORT_KEY, "version_id", "line_no")
    return normalize_headers(
        extract_required_cells(exports_df, dataset, lineage_columns), lineage_columns
    )


def select_health_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine required columns from the health exports as raw strings."""
    return _selected_cells(spark, data_dir, HEALTH)


def select_workout_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine required columns from the workout exports as raw strings."""
    return _selected_cells(spark, data_dir, WORKOUTS)


def read_day(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the workout history to the cleaned zone and read the ``run_date`` partition, as a curation run would."""
    lake = Lake.empty(spark)
    import_history(lake, WORKOUTS, WORKOUT_SESSIONS.read(spark, data_dir))
    return lake.cleaned(WORKOUTS).read({day_partition(run_date)})


def project_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all health rows with curated units and column names, before rounding."""
    return curation.project_health(HEALTH_READINGS.read(spark, data_dir))


def workout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded totals for the workout summary."""
    return curation.workout_totals(WORKOUT_SESSIONS.read(spark, data_dir))


def workout_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded means for the workout summary."""
    return curation.workout_means(WORKOUT_SESSIONS.read(spark, data_dir))


def workout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by day and workout type."""
    return curation.workout_counts(WORKOUT_SESSIONS.read(spark, data_dir))


def attach_workout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join workout totals with session counts on day and workout type."""
    return curation.attach_workout_counts(
        workout_totals(spark, data_dir), workout_counts(spark, data_dir)
    )
