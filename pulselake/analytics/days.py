"""Aggregations at account-day grain, the input to most reports and models."""

from pyspark.sql import DataFrame

from pulselake.functions.measures import heart_rate_midpoint, kj_to_kcal
from pulselake.functions.sql import aliased_columns
from pulselake.functions.times import duration_seconds, seconds_to_minutes

ACCOUNT_DAY_KEY = ("account_id", "activity_date")
ACCOUNT_DAY_WINDOW = "PARTITION BY account_id ORDER BY activity_date"

_DAILY_HEALTH_AGGREGATES = {
    "readings": "count(*)",
    "consumed_kcal": kj_to_kcal("sum(dietary_energy_kj)"),
    "resting_kcal": kj_to_kcal("sum(resting_energy_kj)"),
    "active_kcal": kj_to_kcal("sum(active_energy_kj)"),
    "spent_kcal": kj_to_kcal("sum(resting_energy_kj + active_energy_kj)"),
    "distance_km": "sum(walking__running_distance_km)",
    "stand_hours": "sum(apple_stand_hour_hours)",
    "mean_speed_kmhr": "avg(walking_speed_kmhr)",
    "max_bpm": "max(heart_rate_max_bpm)",
    "min_bpm": "min(heart_rate_min_bpm)",
    "mid_bpm": f"avg({heart_rate_midpoint()})",
}


def week_start(date_expr: str) -> str:
    """Return a SQL expression for the Monday of the week containing ``date_expr``."""
    return f"trunc({date_expr}, 'week')"


def aggregate_daily_health(readings_df: DataFrame, *metrics: str) -> DataFrame:
    """Aggregate readings of any granularity by account and day, computing the given ``metrics`` (default: all)."""
    grouped = readings_df.filter("date IS NOT NULL").groupBy(
        "account_id", *aliased_columns(activity_date="date(date)")
    )
    return grouped.agg(
        *aliased_columns(
            **{
                name: _DAILY_HEALTH_AGGREGATES[name]
                for name in metrics or _DAILY_HEALTH_AGGREGATES
            }
        )
    )


def aggregate_daily_active_energy(readings_df: DataFrame) -> DataFrame:
    """Return ``active_kcal`` per account and day, omitting days with no active energy data."""
    return aggregate_daily_health(
        readings_df.filter("active_energy_kj IS NOT NULL"), "active_kcal"
    )


def aggregate_daily_workouts(sessions_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate session count, energy and minutes by account, start date and ``extra_keys``."""
    grouped = sessions_df.filter("start IS NOT NULL").groupBy(
        "account_id", *aliased_columns(activity_date="date(start)"), *extra_keys
    )
    minutes_expr = seconds_to_minutes(f"sum({duration_seconds('duration')})")
    return grouped.agg(
        *aliased_columns(
            sessions="count(*)",
            workout_kcal="sum(active_energy_kcal)",
            workout_minutes=minutes_expr,
        )
    )


def build_activity_overview(
    readings_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Join daily health and workout totals, and compute the share of active energy spent in workouts."""
    most_frequent_type_expr = (
        "min(struct(-sessions, workout_type)) FILTER (WHERE workout_type IS NOT NULL)"
    )
    workouts_df = (
        aggregate_daily_workouts(sessions_df, "workout_type")
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            *aliased_columns(
                main=most_frequent_type_expr,
                sessions="sum(sessions)",
                workout_kcal="sum(workout_kcal)",
                workout_minutes="sum(workout_minutes)",
            )
        )
    )
    daily_df = aggregate_daily_health(readings_df, "readings", "active_kcal").join(
        workouts_df, list(ACCOUNT_DAY_KEY), "full"
    )
    return daily_df.selectExpr(
        *ACCOUNT_DAY_KEY,
        "coalesce(readings, 0) AS readings",
        "coalesce(sessions, 0) AS sessions",
        "active_kcal",
        "workout_kcal",
        "workout_minutes",
        "if(active_kcal > 0, workout_kcal / active_kcal, NULL) AS workout_share",
        "main.workout_type AS main_type",
    )
