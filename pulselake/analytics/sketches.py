"""Approximate aggregations using bounded-size sketches that are built per task and merged by Spark."""

from pyspark.sql import DataFrame, GroupedData

from pulselake.analytics.days import week_start
from pulselake.analytics.workouts import filter_valid_sessions
from pulselake.datasets import HEALTH
from pulselake.functions.sql import aliased_columns, with_columns

# 2^14 registers: at most 16 KB per day, with a standard error of 0.8%.
_HLL_BITS = 14

_PERCENTILES = (1, 25, 50, 75, 95, 99)
# KLL sketch size: about 200 KB, with a rank error within 0.04% at 99% confidence.
_KLL_SIZE = 8192

# This many counters keeps the count error per workout type below 0.1% of the month's sessions.
_MAX_TRACKED_TYPES = 4096
_MIN_REPORTED_SHARE = 0.0075

# Every task emits a sketch per month. Merge by salt first so that no single task has to merge them all.
_SALT_EXPR = "spark_partition_id() % 512"


def build_daily_account_sketches(
    readings_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Build a daily HyperLogLog ``sketch`` of the accounts with a reading or workout on that day."""
    activity_df = readings_df.selectExpr("account_id", "date AS time").union(
        sessions_df.select("account_id", "start")
    )
    grouped = activity_df.filter("time IS NOT NULL").groupBy(
        *aliased_columns(activity_date="date(time)")
    )
    return grouped.agg(
        *aliased_columns(sketch=f"hll_sketch_agg(account_id, {_HLL_BITS})")
    )


def estimate_active_accounts(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts by merging the daily sketches."""
    periods_expr = f"stack(3, 'day', activity_date, 'week', {week_start('activity_date')}, 'month', trunc(activity_date, 'month'))"
    return (
        daily_sketches_df.selectExpr(
            f"{periods_expr} AS (period, period_start)", "sketch"
        )
        .groupBy("period", "period_start")
        .agg(
            *aliased_columns(
                active_accounts="hll_sketch_estimate(hll_union_agg(sketch))"
            )
        )
    )


def _group_by_month_and_salt(df: DataFrame, timestamp_col: str) -> GroupedData:
    return with_columns(
        df, month_start=f"trunc({timestamp_col}, 'month')", lane=_SALT_EXPR
    ).groupBy("month_start", "lane")


def estimate_metric_quantiles(readings_df: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of each health metric. Every estimate is an observed value."""
    metric_structs = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS n, kll_sketch_agg_double({name}, {_KLL_SIZE}) AS sketch)"
        for name in HEALTH.measures
    )
    partial_sketches_df = _group_by_month_and_salt(
        readings_df.filter("date IS NOT NULL"), "date"
    ).agg(*aliased_columns(measures=f"array({metric_structs})"))
    monthly_df = (
        partial_sketches_df.selectExpr("month_start", "inline(measures)")
        .filter("n > 0")
        .groupBy("month_start", "measure")
        .agg(
            *aliased_columns(
                value_count="sum(n)",
                sketch=f"kll_merge_agg_double(sketch, {_KLL_SIZE})",
            )
        )
    )
    percents = ", ".join(map(str, _PERCENTILES))
    probabilities = ", ".join(f"{percent / 100}D" for percent in _PERCENTILES)
    quantiles_expr = f"arrays_zip(array({percents}), kll_sketch_get_quantile_double(sketch, array({probabilities})))"
    estimates_df = monthly_df.selectExpr(
        "*", f"inline({quantiles_expr}) AS (percent, estimate)"
    )
    return estimates_df.select(
        "month_start", "measure", "percent", "value_count", "estimate"
    )


def estimate_frequent_types(sessions_df: DataFrame) -> DataFrame:
    """Estimate frequent workout types per month, including all with at least 1% of sessions and none below 0.5%."""
    partial_sketches_df = _group_by_month_and_salt(
        filter_valid_sessions(sessions_df), "start"
    ).agg(
        *aliased_columns(
            n="count(*)",
            sketch=f"approx_top_k_accumulate(workout_type, {_MAX_TRACKED_TYPES})",
        )
    )
    monthly_df = partial_sketches_df.groupBy("month_start").agg(
        *aliased_columns(
            month_sessions="sum(n)",
            sketch=f"approx_top_k_combine(sketch, {_MAX_TRACKED_TYPES})",
        )
    )
    # At most 200 types can each have a share of 0.5% or more.
    top_types_df = with_columns(
        monthly_df, type="explode(approx_top_k_estimate(sketch, 200))"
    )
    return top_types_df.filter(
        f"type.count >= month_sessions * {_MIN_REPORTED_SHARE}"
    ).selectExpr(
        "month_start",
        "type.item AS workout_type",
        "type.count AS estimated_sessions",
        "month_sessions",
    )
