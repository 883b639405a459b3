"""Audits of the raw zone: uploaded files, their contents and their notifications."""

from pyspark.sql import DataFrame, SparkSession

from pulselake.datasets import HEALTH
from pulselake.operators.exports import validate_files
from pulselake.plans.lake import Lake
from pulselake.quality import contents, deliveries, layouts, uploads
from pulselake.sources.tables import EXPORT_FILES, OBJECT_EVENTS, STREAM_RECORDS
from pulselake.sources.workspace import materialized, write_table


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a validation result for each uploaded file: ignored, empty, missing columns, invalid timestamp or valid."""
    with materialized(
        validate_files(EXPORT_FILES.read(spark, data_dir))
    ) as validation_df:
        return write_table(
            uploads.mark_versions_to_load(validation_df),
            Lake.empty(spark).report("verdicts"),
        )


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine required cells that fail to parse, along with their source lines, for later repair."""
    return write_table(
        contents.find_invalid_cells(EXPORT_FILES.read(spark, data_dir)),
        Lake.empty(spark).report("bad_cells"),
    )


def normalize_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header to its normalized column name and count export versions with name collisions."""
    return layouts.header_names(EXPORT_FILES.read(spark, data_dir))


def infer_export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file and report conflicts between files to help define an explicit schema."""
    return contents.infer_column_types(EXPORT_FILES.read(spark, data_dir))


def export_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift (changed columns or column order) between an account's consecutive export dates."""
    return layouts.layout_drift(EXPORT_FILES.read(spark, data_dir))


def diff_export_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in each re-upload to distinguish duplicates from corrections."""
    return uploads.version_changes(EXPORT_FILES.read(spark, data_dir))


def unpivot_extra_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the numeric health metrics dropped during cleaning into long format."""
    return contents.extra_metrics(EXPORT_FILES.read(spark, data_dir), HEALTH)


def export_pair_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when valid health and workout exports were both available, per account and date."""
    return uploads.pair_readiness(EXPORT_FILES.read(spark, data_dir))


def export_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each date's exports received by cutoff hours after the day ends, to help schedule the daily run."""
    return uploads.arrival_delays(EXPORT_FILES.read(spark, data_dir))


def reconcile_stream_with_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live health messages with exports by account and day to find days present in only one source."""
    return deliveries.reconcile_channels(
        STREAM_RECORDS.read(spark, data_dir), EXPORT_FILES.read(spark, data_dir)
    )


def reconcile_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that never triggered a load, triggers without a file, and each notification's delay."""
    return deliveries.reconcile_events(
        EXPORT_FILES.read(spark, data_dir), OBJECT_EVENTS.read(spark, data_dir)
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages per account to help choose a watermark delay."""
    return deliveries.message_lateness(STREAM_RECORDS.read(spark, data_dir))
