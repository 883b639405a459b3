"""Streaming heart rate jobs: the latest value per account, and alerts for unusually high readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulselake.datasets import HEALTH
from pulselake.functions.measures import heart_rate_midpoint
from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.operators.cleaning import add_date_parts
from pulselake.operators.lookup import skew_aware_join
from pulselake.operators.messages import parse_messages
from pulselake.operators.running import cumulative_counts
from pulselake.plans.lake import Lake
from pulselake.sources.partitioned import PartitionedTable
from pulselake.sources.revised import MergeOnReadTable
from pulselake.sources.workspace import materialize
from pulselake.streaming.runner import (
    DEFAULT_INTERVAL,
    Interval,
    append_deduplicated,
    upsert_stream,
)

# The latest heart rate table is sharded by account so it can be compacted one shard at a time.
_SHARDS = 8


def latest_heart_rates(lake: Lake) -> MergeOnReadTable:
    """Return the table of each account's latest message that has both a minimum and a maximum heart rate."""
    rate_columns = (
        "heart_rate_max_bpm double, heart_rate_min_bpm double, mid_bpm double"
    )
    schema = f"account_id bigint, record_id bigint, date timestamp_ntz, {rate_columns}"
    return lake.revised("live/latest_heart_rate", schema, ["account_id"], ["shard"])


def track_latest_heart_rate(
    lake: Lake, records: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Upsert into ``latest_heart_rates`` by event time, so a late message never overwrites a newer one."""
    messages = parse_messages(records, HEALTH).filter(
        f"{heart_rate_midpoint()} IS NOT NULL"
    )
    agg_exprs = aliased_columns(
        newest="max(struct(date, record_id, heart_rate_max_bpm, heart_rate_min_bpm))"
    )
    latest_df = with_columns(
        messages.groupBy("account_id").agg(*agg_exprs).select("account_id", "newest.*"),
        mid_bpm=heart_rate_midpoint(),
        shard=f"pmod(hash(account_id), {_SHARDS})",
    )
    checkpoint = lake.checkpoint("latest_heart_rate")
    return upsert_stream(latest_df, latest_heart_rates(lake), checkpoint, interval)


def alert_thresholds(
    history: DataFrame, percentile: int = 99, min_readings: int = 20
) -> DataFrame:
    """Return the nearest-rank ``percentile`` of peak heart rate for each account with at least ``min_readings``."""
    counts = cumulative_counts(history, ["account_id"], "heart_rate_max_bpm")
    percentile_df = counts.filter(
        f"total >= {min_readings} AND below * 100 < total * {percentile} AND (below + copies) * 100 >= total * {percentile}"
    )
    return percentile_df.selectExpr("account_id", "heart_rate_max_bpm AS threshold_bpm")


def heart_rate_alerts(lake: Lake) -> PartitionedTable:
    """Return the alerts table, with one row per record whose heart rate exceeded its account's threshold."""
    rate_columns = "heart_rate_max_bpm double, threshold_bpm double"
    return lake.table(
        "live/heart_rate_alerts",
        f"record_id bigint, account_id bigint, date timestamp_ntz, {rate_columns}",
    )


def raise_heart_rate_alerts(
    lake: Lake,
    records: DataFrame,
    history: DataFrame,
    interval: Interval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append an alert for each record above its account's threshold, derived from the cleaned ``history``.

    Thresholds are computed once, when the query starts. The query avoids the state store because
    stateful operators disable adaptive query execution, which the join needs to handle skewed accounts.
    """
    thresholds = materialize(alert_thresholds(history), "thresholds")
    messages = parse_messages(records, HEALTH).select(
        "record_id", "account_id", "date", "heart_rate_max_bpm"
    )
    alerts = skew_aware_join(messages, thresholds, ["account_id"]).filter(
        "heart_rate_max_bpm > threshold_bpm"
    )
    checkpoint = lake.checkpoint("heart_rate_alerts")
    return append_deduplicated(
        add_date_parts(alerts, "date"),
        heart_rate_alerts(lake),
        ["record_id"],
        checkpoint,
        interval,
    )
