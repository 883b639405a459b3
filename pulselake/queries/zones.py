"""Audits and repairs of the cleaned zone."""

from pyspark.sql import DataFrame, SparkSession

from pulselake.datasets import DATE_PARTITION_COLUMNS, HEALTH
from pulselake.functions.sql import union_all
from pulselake.operators.cleaning import add_date_parts
from pulselake.plans.lake import Lake
from pulselake.plans.loading import import_history
from pulselake.quality import repairs, spellings, zones
from pulselake.sources.partitioned import as_read
from pulselake.sources.tables import HEALTH_READINGS, HISTORY, WORKOUT_SESSIONS
from pulselake.sources.workspace import write_table


def dedupe_cleaned_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the health history without duplicates from repeated appends, keeping rows from the latest export."""
    table = Lake.empty(spark).table(
        f"repaired/{HEALTH.cleaned_folder}", f"{HEALTH.schema}, copies bigint"
    )
    deduplicated_df = repairs.deduplicate_readings(
        HEALTH_READINGS.read(spark, data_dir)
    )
    table.replace(add_date_parts(deduplicated_df, "date"), layout=as_read)
    return table.read().drop(*DATE_PARTITION_COLUMNS)


def quarantine_implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plausible health rows to the cleaned zone and quarantine the rest with their failure reasons."""
    lake = Lake.empty(spark)
    valid_df, invalid_df = repairs.split_implausible(
        HEALTH_READINGS.read(spark, data_dir)
    )
    import_history(lake, HEALTH, valid_df)
    return write_table(invalid_df, lake.report("implausible_readings"))


def repair_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair swapped, impossible or incorrectly scaled health metrics and return only the repaired rows."""
    return repairs.repair_readings(HEALTH_READINGS.read(spark, data_dir)).filter(
        "repairs <> ''"
    )


def rerun_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports appended more than once and report the excess active energy from the duplicates."""
    return union_all(
        zones.find_duplicate_loads(table.read(spark, data_dir), dataset)
        for dataset, table in HISTORY.items()
    )


def off_day_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day whose event date differs from their export date. Single-day curation misses these rows."""
    return union_all(
        zones.off_day_rows(table.read(spark, data_dir), dataset)
        for dataset, table in HISTORY.items()
    )


def reconcile_workout_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's cleaned workouts with the curated summary to report data lost during curation."""
    return zones.curation_losses(WORKOUT_SESSIONS.read(spark, data_dir))


def profile_health_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for each health metric to monitor coverage and detect unit changes."""
    return zones.profile_measures(HEALTH_READINGS.read(spark, data_dir), HEALTH)


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List date ranges whose health exports were never loaded, so they can be requested again."""
    return zones.missing_exports(HEALTH_READINGS.read(spark, data_dir))


def workout_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the workout types that differ only in case, spacing or Unicode form."""
    return spellings.type_spellings(WORKOUT_SESSIONS.read(spark, data_dir))
