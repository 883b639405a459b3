"""Daily and weekly trends in each account's health metrics."""

from pyspark.sql import DataFrame

from pulselake.analytics.days import (
    ACCOUNT_DAY_KEY,
    ACCOUNT_DAY_WINDOW,
    aggregate_daily_active_energy,
    aggregate_daily_health,
    week_start,
)
from pulselake.functions.sql import aliased_columns, with_columns


def _trailing_days_window(start_days_ago: int, end_days_ago: int = 0) -> str:
    """Build a trailing window clause. It uses a RANGE frame so that missing days don't widen the window."""
    return f"OVER ({ACCOUNT_DAY_WINDOW} RANGE BETWEEN {start_days_ago} PRECEDING AND {end_days_ago} PRECEDING)"


def compute_energy_balance(readings_df: DataFrame) -> DataFrame:
    """Compute weekly calories consumed minus burned and the running total, using only days with both values."""
    daily_df = aggregate_daily_health(
        readings_df, "consumed_kcal", "spent_kcal"
    ).filter("consumed_kcal + spent_kcal IS NOT NULL")
    weekly_df = daily_df.groupBy(
        "account_id", *aliased_columns(week_start=week_start("activity_date"))
    ).agg(
        *aliased_columns(
            logged_days="int(count(*))",
            consumed_kcal="sum(consumed_kcal)",
            spent_kcal="sum(spent_kcal)",
        )
    )
    return with_columns(
        weekly_df,
        balance_kcal="consumed_kcal - spent_kcal",
        running_balance_kcal="sum(consumed_kcal - spent_kcal) OVER (PARTITION BY account_id ORDER BY week_start)",
    )


def compute_energy_trends(readings_df: DataFrame) -> DataFrame:
    """Return daily active energy with its 7-day and 28-day moving averages and week-over-week ratio."""
    rolling_df = with_columns(
        aggregate_daily_active_energy(readings_df),
        days_7=f"int(count(*) {_trailing_days_window(6)})",
        days_28=f"int(count(*) {_trailing_days_window(27)})",
        mean_7_kcal=f"avg(active_kcal) {_trailing_days_window(6)}",
        mean_28_kcal=f"avg(active_kcal) {_trailing_days_window(27)}",
        week_before=f"max(active_kcal) {_trailing_days_window(7, 7)}",
    )
    return with_columns(
        rolling_df, week_ratio="if(week_before > 0, active_kcal / week_before, NULL)"
    ).drop("week_before")


def interpolate_daily_energy(
    readings_df: DataFrame, max_gap_days: int = 7
) -> DataFrame:
    """Return daily active energy, linearly interpolating gaps of up to ``max_gap_days`` days."""
    observed_df = with_columns(
        aggregate_daily_active_energy(readings_df),
        days_to_next=f"datediff(lead(activity_date) OVER ({ACCOUNT_DAY_WINDOW}), activity_date)",
        rise=f"lead(active_kcal) OVER ({ACCOUNT_DAY_WINDOW}) - active_kcal",
    )
    days_to_fill_expr = f"if(days_to_next - 1 <= {max_gap_days}, days_to_next - 1, 0)"
    return with_columns(
        observed_df, step=f"explode(sequence(0, {days_to_fill_expr}))"
    ).select(
        "account_id",
        *aliased_columns(
            activity_date="activity_date + step",
            active_kcal="if(step = 0, active_kcal, active_kcal + rise * step / days_to_next)",
            is_filled="step > 0",
        ),
    )


def flag_elevated_min_heart_rates(
    readings_df: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
    threshold_bpm: float = 8,
) -> DataFrame:
    """Flag days whose minimum heart rate is at least ``threshold_bpm`` above the median of the preceding days."""
    daily_min_df = aggregate_daily_health(
        readings_df.filter("heart_rate_min_bpm > 0"), "min_bpm"
    )
    history_df = with_columns(
        daily_min_df,
        recent=f"sort_array(collect_list(min_bpm) {_trailing_days_window(lookback_days, 1)})",
    )
    baseline_df = history_df.filter(f"size(recent) >= {min_baseline_days}").select(
        *ACCOUNT_DAY_KEY,
        *aliased_columns(
            low_bpm="min_bpm",
            baseline_days="size(recent)",
            baseline_bpm="(recent[(size(recent) - 1) div 2] + recent[size(recent) div 2]) / 2",
        ),
    )
    excess_expr = "low_bpm - baseline_bpm"
    return with_columns(
        baseline_df,
        excess_bpm=excess_expr,
        is_anomaly=f"{excess_expr} >= {threshold_bpm}",
    )
