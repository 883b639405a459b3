"""Streaming jobs that process all available data in their source table and then stop."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulselake.datasets import (
    DATASETS,
    DATE_PARTITION_COLUMNS,
    EXPORT_KEY,
    HEALTH,
    WORKOUTS,
    Dataset,
)
from pulselake.functions.sql import union_all
from pulselake.operators.exports import filter_well_formed
from pulselake.operators.lookup import skew_aware_join, split_by_bloom_filter
from pulselake.plans.lake import Lake
from pulselake.plans.publishing import register_curated
from pulselake.plans.workflow import (
    daily_totals,
    read_published,
    bootstrap_from_history,
)
from pulselake.sources.catalog import new_database_name
from pulselake.sources.tables import (
    EXPORT_FILES,
    HEALTH_READINGS,
    OBJECT_EVENTS,
    STREAM_RECORDS,
)
from pulselake.streaming import arrivals, curation, heart_rate, landing, windows
from pulselake.streaming.runner import DRAIN


def land_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ingestion stream records unchanged to the raw zone, exactly once across restarts."""
    lake = Lake.empty(spark)
    landing.land_records(
        lake, STREAM_RECORDS.stream(spark, data_dir), DRAIN
    ).awaitTermination()
    return landing.landed_records(lake).read().drop(*DATE_PARTITION_COLUMNS, "batch")


def route_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ingestion stream into valid messages and failed records tagged with a failure reason."""
    lake = Lake.empty(spark)
    landing.route_records(
        lake, STREAM_RECORDS.stream(spark, data_dir), DRAIN
    ).awaitTermination()
    return landing.routed_records(lake)


def stream_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingestion stream deliveries, distinct records, senders and bytes per 120-second window."""
    lake = Lake.empty(spark)
    landing.monitor_volume(
        lake, STREAM_RECORDS.stream(spark, data_dir), DRAIN
    ).awaitTermination()
    return landing.ingest_volume(lake).read().drop(*DATE_PARTITION_COLUMNS)


def match_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert storage notifications into load triggers, one per new object in the raw zone."""
    lake = Lake.empty(spark)
    arrivals.fire_triggers(
        lake, OBJECT_EVENTS.stream(spark, data_dir), DRAIN
    ).awaitTermination()
    return arrivals.load_triggers(lake).read().drop(*DATE_PARTITION_COLUMNS, "minute")


def _curate_on_arrival(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    lake = Lake.empty(spark)
    file_stream = EXPORT_FILES.stream(spark, data_dir)
    arrivals.process_new_exports(
        lake, dataset, file_stream, new_database_name(), DRAIN
    ).awaitTermination()
    return lake.curated(dataset).read()


def curate_health_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, curate and publish health exports as they arrive; corrected uploads replace earlier ones."""
    return _curate_on_arrival(spark, data_dir, HEALTH)


def curate_workouts_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the curated workout summary as exports arrive, including late and corrected exports."""
    return _curate_on_arrival(spark, data_dir, WORKOUTS)


def load_announced_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the uploads referenced by storage notifications into the history and return daily totals."""
    lake = Lake.empty(spark)
    database = new_database_name()
    bootstrap_from_history(lake, data_dir)
    register_curated(lake, database)
    event_stream = OBJECT_EVENTS.stream(spark, data_dir)
    read_uploads = partial(EXPORT_FILES.read, spark, data_dir)
    arrivals.process_announced_exports(
        lake, event_stream, read_uploads, database, DRAIN
    ).awaitTermination()

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        export_keys_df = (
            filter_well_formed(lake.upload_log(dataset).read())
            .select(*EXPORT_KEY)
            .distinct()
        )
        unmatched_df, candidates_df = split_by_bloom_filter(
            lake.cleaned(dataset).read(), export_keys_df, EXPORT_KEY
        )
        joined_df = union_all(
            [
                unmatched_df,
                skew_aware_join(
                    candidates_df,
                    export_keys_df.selectExpr("*", "struct(*) AS export"),
                    EXPORT_KEY,
                    "left",
                ),
            ]
        )
        load_metrics = {
            "loaded_rows": "count(export)",
            "loaded_exports": "count(DISTINCT export)",
        }
        return daily_totals(
            dataset, joined_df, read_published(lake, database, dataset), **load_metrics
        )

    return union_all(map(summarize_dataset, DATASETS))


def stream_curate_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform health messages directly into curated rows, deduplicating retries and redeliveries."""
    lake = Lake.empty(spark)
    curation.curate_health_messages(
        lake, STREAM_RECORDS.stream(spark, data_dir), DRAIN
    ).awaitTermination()
    return curation.live_health(lake).read().drop("digest", "minute")


def stream_workout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a daily summary per account and workout type from workout messages."""
    lake = Lake.empty(spark)
    curation.summarize_workout_messages(
        lake, STREAM_RECORDS.stream(spark, data_dir), DRAIN
    ).awaitTermination()
    return curation.live_workout_summary(lake).read()


def stream_sliding_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's heart rate and active energy over 15-minute sliding event-time windows."""
    lake = Lake.empty(spark)
    windows.slide_heart_rate(
        lake, STREAM_RECORDS.stream(spark, data_dir), DRAIN
    ).awaitTermination()
    return (
        windows.heart_rate_windows(lake)
        .read()
        .drop(*DATE_PARTITION_COLUMNS, "midpoints")
    )


def stream_wear_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's live readings into periods of continuous wear, separated by inactivity gaps."""
    lake = Lake.empty(spark)
    windows.track_wear(
        lake, STREAM_RECORDS.stream(spark, data_dir), DRAIN
    ).awaitTermination()
    return windows.wear_sessions(lake)


def stream_workout_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join workout messages with the heart rates sent during each workout, regardless of arrival order."""
    lake = Lake.empty(spark)
    windows.join_workout_heart_rate(
        lake, STREAM_RECORDS.stream(spark, data_dir), DRAIN
    ).awaitTermination()
    return windows.workout_heart_rates(lake).read().drop(*DATE_PARTITION_COLUMNS)


def stream_latest_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each account's latest heart rate. Late messages never overwrite newer readings."""
    lake = Lake.empty(spark)
    heart_rate.track_latest_heart_rate(
        lake, STREAM_RECORDS.stream(spark, data_dir), DRAIN
    ).awaitTermination()
    return heart_rate.latest_heart_rates(lake).read().drop("shard")


def stream_heart_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a live heart rate exceeds the account's historical 99th percentile."""
    lake = Lake.empty(spark)
    history_df = HEALTH_READINGS.read(spark, data_dir)
    heart_rate.raise_heart_rate_alerts(
        lake, STREAM_RECORDS.stream(spark, data_dir), history_df, DRAIN
    ).awaitTermination()
    return heart_rate.heart_rate_alerts(lake).read().drop(*DATE_PARTITION_COLUMNS)
