"""Delivery completeness and latency checks for notifications and messages."""

from pyspark.sql import DataFrame

from pulselake.datasets import HEALTH
from pulselake.functions.measures import kj_to_kcal
from pulselake.functions.sql import aliased_columns, union_all, with_columns
from pulselake.functions.times import seconds_between
from pulselake.operators.cleaning import clean_exports
from pulselake.operators.events import RAW_BUCKET, upload_events
from pulselake.operators.exports import current_exports
from pulselake.operators.messages import parse_keyed_messages, parse_messages
from pulselake.operators.running import add_running_aggregate, add_range_buckets


def reconcile_events(
    files_df: DataFrame, events_df: DataFrame, bucket: str = RAW_BUCKET
) -> DataFrame:
    """Full outer join files to trigger events, returning each version's match status and trigger delay."""
    triggers_df = (
        upload_events(events_df, bucket)
        .filter("version_id IS NOT NULL")
        .groupBy("version_id")
        .agg(
            *aliased_columns(
                triggers="count(DISTINCT event_id)", first_event_time="min(event_time)"
            )
        )
    )
    status = "CASE WHEN triggers IS NULL THEN 'no_event' WHEN arrived_at IS NULL THEN 'no_file' ELSE 'matched' END"
    return files_df.join(triggers_df, "version_id", "full").selectExpr(
        "version_id",
        f"{status} AS status",
        "account_id",
        "file_name",
        "coalesce(triggers, 0) AS trigger_count",
        "first_event_time",
        f"{seconds_between('arrived_at', 'first_event_time')} AS delay_seconds",
    )


def reconcile_channels(records_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Compare health readings from deduplicated stream messages with those from exports, per account and day."""
    streamed_df = with_columns(
        parse_keyed_messages(records_df, HEALTH).distinct(), is_message="true"
    )
    exported_df = with_columns(
        clean_exports(current_exports(files_df, HEALTH), HEALTH), is_message="false"
    )
    readings_df = union_all([streamed_df, exported_df]).filter("date IS NOT NULL")
    return readings_df.groupBy(
        "account_id", *aliased_columns(activity_date="date(date)")
    ).agg(
        *aliased_columns(
            source="CASE WHEN every(is_message) THEN 'stream_only' WHEN any(is_message) THEN 'both' "
            "ELSE 'export_only' END",
            messages="count_if(is_message)",
            export_rows="count_if(NOT is_message)",
            streamed_kcal=kj_to_kcal("sum(if(is_message, active_energy_kj, NULL))"),
            exported_kcal=kj_to_kcal("sum(if(is_message, NULL, active_energy_kj))"),
        )
    )


def message_lateness(records_df: DataFrame) -> DataFrame:
    """Summarize, per account, how far health messages lag behind the maximum event time of earlier arrivals."""
    messages_df = (
        parse_messages(records_df, HEALTH)
        .select("record_id", "account_id", "arrived_at", "date")
        .distinct()
    )
    window_args = {"keys": ["account_id"], "order": ["arrived_at", "record_id"]}
    running_max_df = add_running_aggregate(
        add_range_buckets(messages_df, **window_args), "max", "date", **window_args
    )
    lags_df = with_columns(
        running_max_df,
        lag=f"if(earlier > date, {seconds_between('date', 'earlier')}, 0)",
    )
    return lags_df.groupBy("account_id").agg(
        *aliased_columns(
            messages="count(*)",
            out_of_order="count_if(lag > 0)",
            over_10_minutes="count_if(lag > 600)",
            over_1_hour="count_if(lag > 3600)",
            max_lag_seconds="max(lag)",
        )
    )
