"""Population-level analytics: activity by weekday and hour, metric correlations and cohort retention."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.analytics.days import ACCOUNT_DAY_KEY, week_start
from pulselake.functions.measures import heart_rate_midpoint, kj_to_kcal, round_half_up
from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.operators.lookup import skew_aware_join
from pulselake.operators.running import cumulative_counts
from pulselake.sources.workspace import materialize

# Round sums so that floating-point summation order can't break ties. Keys are in alphabetical order.
_CORRELATION_METRICS = {
    "active": round_half_up("sum(active_energy_kj)", 3),
    "distance": round_half_up("sum(walking__running_distance_km)", 3),
    "high": "max(heart_rate_max_bpm)",
    "low": "min(heart_rate_min_bpm)",
    "resting": round_half_up("sum(resting_energy_kj)", 3),
}


def aggregate_by_weekday_and_hour(readings_df: DataFrame) -> DataFrame:
    """Average energy and heart rate by weekday and hour, excluding days with data in only one hour (daily totals)."""
    hourly_df = (
        readings_df.filter("date IS NOT NULL")
        .groupBy(
            "account_id",
            *aliased_columns(activity_date="date(date)", hour_of_day="hour(date)"),
        )
        .agg(
            *aliased_columns(
                active_kj="sum(active_energy_kj)",
                total_bpm=f"sum({heart_rate_midpoint()})",
                rates=f"count({heart_rate_midpoint()})",
            )
        )
    )
    with_hour_count_df = with_columns(
        hourly_df, hours_in_day="count(*) OVER (PARTITION BY account_id, activity_date)"
    )
    return (
        with_hour_count_df.filter("hours_in_day > 1")
        .groupBy(*aliased_columns(weekday="weekday(activity_date) + 1"), "hour_of_day")
        .agg(
            *aliased_columns(
                accounts="count(DISTINCT account_id)",
                account_hours="count(*)",
                mean_active_kcal=f"{kj_to_kcal('sum(active_kj)')} / count(*)",
                mean_mid_bpm="try_divide(sum(total_bpm), sum(rates))",
            )
        )
    )


def compute_metric_correlations(readings_df: DataFrame) -> DataFrame:
    """Compute pairwise Spearman correlations of five daily metrics, over account-days where all are non-null.

    Ranks are derived from cumulative counts of distinct values to avoid a single-partition sort.
    """
    daily_df = (
        readings_df.filter("date IS NOT NULL")
        .groupBy("account_id", *aliased_columns(activity_date="date(date)"))
        .agg(*aliased_columns(**_CORRELATION_METRICS))
        .dropna()
    )
    # Materialize the sums because they become join keys: recomputed floating-point sums may differ slightly.
    unpivot_expr = (
        f"posexplode(array({', '.join(_CORRELATION_METRICS)})) AS (measure, value)"
    )
    values_df = materialize(daily_df, "daily-figures").selectExpr(
        *ACCOUNT_DAY_KEY, unpivot_expr
    )
    # Use average ranks for ties, centered so that a constant metric has exactly zero variance.
    ranks_df = cumulative_counts(values_df, ["measure"], "value").selectExpr(
        "measure", "value", "below + (copies - total) / 2 AS rank"
    )
    rank_exprs = {
        name: f"max(if(measure = {index}, rank, NULL))"
        for index, name in enumerate(_CORRELATION_METRICS)
    }
    # Every value has a rank. The left join only prevents Spark from broadcasting the exploded side,
    # whose size it underestimates.
    ranked_df = (
        skew_aware_join(values_df, ranks_df, ["measure", "value"], "left")
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*aliased_columns(**rank_exprs))
    )
    pair_structs = ", ".join(
        f"struct('{a}' AS measure_a, '{b}' AS measure_b, count(*) AS account_days, "
        f"try_divide(sum({a} * {b}), sqrt(sum({a} * {a}) * sum({b} * {b}))) AS rank_correlation)"
        for a, b in combinations(_CORRELATION_METRICS, 2)
    )
    return ranked_df.selectExpr(f"array({pair_structs}) AS pairs").selectExpr(
        "inline(pairs)"
    )


def compute_weekly_retention(
    readings_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Compute the share of each weekly cohort's accounts that have an export in each week since their first."""
    activity_cols = aliased_columns(
        account_id="account_id", week=week_start("export_date")
    )
    active_weeks_df = (
        readings_df.select(*activity_cols)
        .union(sessions_df.select(*activity_cols))
        .distinct()
    )
    with_cohort_df = with_columns(
        active_weeks_df, cohort_week="min(week) OVER (PARTITION BY account_id)"
    )
    counts_df = with_cohort_df.groupBy(
        "cohort_week",
        *aliased_columns(weeks_since="int(datediff(week, cohort_week) div 7)"),
    ).count()
    cohorts_df = (
        counts_df.groupBy("cohort_week")
        .agg(
            *aliased_columns(
                active="map_from_entries(collect_list(struct(weeks_since, count)))"
            )
        )
        .withColumn("last_week", active_weeks_df.select(F.max("week")).scalar())
    )
    cohort_weeks_df = with_columns(
        cohorts_df,
        weeks_since="explode(sequence(0, int(datediff(last_week, cohort_week) div 7)))",
    )
    active_count_expr = "coalesce(active[weeks_since], 0)"
    retention_cols = aliased_columns(
        cohort_accounts="active[0]",
        active_accounts=active_count_expr,
        retention=f"{active_count_expr} / active[0]",
    )
    return cohort_weeks_df.select("cohort_week", "weeks_since", *retention_cols)
