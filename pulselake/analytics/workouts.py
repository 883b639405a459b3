"""Analytics by workout type: period rollups, duration percentiles and frequent itemsets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from pulselake.analytics.days import week_start
from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.functions.times import duration_seconds, seconds_to_minutes
from pulselake.operators.lookup import skew_aware_join
from pulselake.operators.running import cumulative_counts
from pulselake.sources.workspace import materialize

_PERCENTILES = (25, 50, 75, 95)


def filter_valid_sessions(sessions_df: DataFrame) -> DataFrame:
    """Return sessions with a non-null workout type and start time."""
    return sessions_df.filter("workout_type IS NOT NULL AND start IS NOT NULL")


def build_period_rollup(sessions_df: DataFrame) -> DataFrame:
    """Compute monthly, yearly and all-time totals, per workout type and across all types ('*').

    Sessions are pre-aggregated by account, type and month, so fewer rows are exploded into the six rollup levels.
    """
    durations_df = with_columns(
        filter_valid_sessions(sessions_df), seconds=duration_seconds("duration")
    )
    monthly_df = durations_df.groupBy(
        "account_id",
        "workout_type",
        *aliased_columns(month_start="trunc(start, 'month')"),
    ).agg(
        *aliased_columns(
            sessions="count(*)",
            total_seconds="sum(seconds)",
            energy_kcal="sum(active_energy_kcal)",
            distance_km="sum(distance_km)",
            peak_bpm="max(max_heart_rate_bpm)",
            bpm_seconds="sum(avg_heart_rate_bpm * seconds)",
            rated_seconds="sum(if(avg_heart_rate_bpm IS NULL, NULL, seconds))",
        )
    )
    periods_expr = (
        "array(left(string(month_start), 7), left(string(month_start), 4), 'all')"
    )
    exploded_df = with_columns(
        with_columns(monthly_df, period=f"explode({periods_expr})"),
        all_types="explode(array(false, true))",
    )
    return exploded_df.groupBy(
        "period",
        "all_types",
        *aliased_columns(workout_type="if(all_types, '*', workout_type)"),
    ).agg(
        *aliased_columns(
            sessions="sum(sessions)",
            accounts="count(DISTINCT account_id)",
            minutes=seconds_to_minutes("sum(total_seconds)"),
            energy_kcal="sum(energy_kcal)",
            distance_km="sum(distance_km)",
            peak_bpm="max(peak_bpm)",
            weighted_bpm="try_divide(sum(bpm_seconds), sum(rated_seconds))",
        )
    )


def compute_duration_percentiles(sessions_df: DataFrame) -> DataFrame:
    """Compute exact, interpolated duration percentiles per workout type from cumulative counts of distinct values."""

    def build_duration_at_rank_expr(rank_expr: str) -> str:
        return f"max(if(below <= {rank_expr}, seconds, NULL))"

    def build_percentile_expr(percent: int) -> str:
        scaled_rank_expr = f"(total - 1) * {percent}"
        lower = build_duration_at_rank_expr(f"{scaled_rank_expr} div 100")
        upper = build_duration_at_rank_expr(f"{scaled_rank_expr} div 100 + 1")
        return seconds_to_minutes(
            f"{lower} + ({upper} - {lower}) * (max({scaled_rank_expr}) % 100) / 100D"
        )

    valid_df = sessions_df.filter("workout_type IS NOT NULL")
    duration_counts_df = cumulative_counts(
        with_columns(valid_df, seconds=duration_seconds("duration")),
        ["workout_type"],
        "seconds",
    )
    percentile_exprs = {
        f"p{percent}_minutes": build_percentile_expr(percent)
        for percent in _PERCENTILES
    }
    return duration_counts_df.groupBy("workout_type").agg(
        *aliased_columns(sessions="max(total)", **percentile_exprs)
    )


def find_frequent_itemsets(
    sessions_df: DataFrame, min_support_percent: int = 1, min_baskets: int = 3
) -> DataFrame:
    """Find frequent itemsets of two or more workout types with FP-Growth, using one basket per account and week.

    Infrequent types can't appear in a frequent itemset, so they are pruned before baskets are collected.
    This bounds basket size even for accounts with a long tail of custom workout types.
    """
    weekly_df = filter_valid_sessions(sessions_df).select(
        "account_id", "workout_type", *aliased_columns(week=week_start("start"))
    )
    basket_count = weekly_df.select("account_id", "week").distinct().count()
    min_support_count = max(
        min_baskets, math.ceil(basket_count * min_support_percent / 100)
    )
    items_df = weekly_df.distinct()
    frequent_types_df = (
        items_df.groupBy("workout_type").count().filter(f"count >= {min_support_count}")
    )
    grouped = skew_aware_join(
        items_df, frequent_types_df, ["workout_type"], "left"
    ).groupBy("account_id", "week")
    baskets_df = grouped.agg(
        *aliased_columns(items="collect_list(if(count IS NULL, NULL, workout_type))")
    ).select("items")
    # FPGrowth takes support as a fraction and rounds it up to a count; subtract 0.5 to avoid rounding errors.
    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_support_count - 0.5) / max(basket_count, 1))
    )
    itemsets_df = fp_growth.fit(materialize(baskets_df, "baskets")).freqItemsets
    return itemsets_df.filter(
        f"size(items) > 1 AND freq >= {min_support_count}"
    ).select(
        *aliased_columns(
            workout_types="array_join(sort_array(items), '|')",
            type_count="size(items)",
            baskets="freq",
            support=f"try_divide(freq, {basket_count})",
        )
    )
