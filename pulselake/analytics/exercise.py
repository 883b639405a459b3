"""Workout interval analysis: overlapping sessions, and health readings during and after workouts."""

from pyspark.sql import DataFrame

from pulselake.functions.measures import kj_to_kcal
from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.functions.times import duration_seconds, add_seconds, seconds_between
from pulselake.operators.intervals import (
    Rollup,
    aggregate_within,
    first_within,
    merge_overlaps,
)

_INTERVAL_KEY = ("account_id", "start", "end_time")


def _get_timed_sessions(sessions_df: DataFrame) -> DataFrame:
    """Return sessions with a start time and a parseable duration, adding ``seconds`` and ``end_time``."""
    durations_df = with_columns(sessions_df, seconds=duration_seconds("duration"))
    valid_df = durations_df.filter("start IS NOT NULL AND seconds IS NOT NULL")
    return with_columns(valid_df, end_time=add_seconds("start", "seconds"))


def merge_overlapping_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each account's overlapping sessions into blocks, reporting elapsed and total recorded time."""
    rollups = {
        "sessions": Rollup("sum", "1"),
        "recorded_seconds": Rollup("sum", "seconds"),
    }
    merged_df = merge_overlaps(
        _get_timed_sessions(sessions_df).filter("seconds > 0"), rollups
    )
    duration_cols = aliased_columns(
        block_seconds=seconds_between("block_start", "block_end")
    )
    return merged_df.select(
        "account_id", "block_start", "block_end", *duration_cols, *rollups
    )


def aggregate_workout_readings(
    sessions_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Compute the reading count, active energy and peak heart rate within each distinct workout interval."""
    rollups = {
        "readings": Rollup("sum", "1"),
        "active_kj": Rollup("sum", "active_energy_kj"),
        "peak_bpm": Rollup("max", "heart_rate_max_bpm"),
    }
    aggregated_df = aggregate_within(
        _get_timed_sessions(sessions_df).select(*_INTERVAL_KEY).distinct(),
        readings_df,
        rollups,
    )
    total_cols = aliased_columns(
        readings="coalesce(readings, 0)", active_kcal=kj_to_kcal("active_kj")
    )
    return aggregated_df.select(*_INTERVAL_KEY, *total_cols, "peak_bpm")


def compute_heart_rate_recovery(
    sessions_df: DataFrame, readings_df: DataFrame, tolerance_seconds: int = 7200
) -> DataFrame:
    """Compute the heart rate drop from each distinct workout interval's peak to the first post-workout reading."""
    valid_df = _get_timed_sessions(sessions_df).filter("max_heart_rate_bpm IS NOT NULL")
    peaks_df = valid_df.groupBy(*_INTERVAL_KEY).agg(
        *aliased_columns(peak_bpm="max(max_heart_rate_bpm)")
    )
    post_workout_df = first_within(
        peaks_df,
        readings_df.filter("heart_rate_min_bpm > 0"),
        since="end_time",
        seconds=tolerance_seconds,
        value="heart_rate_min_bpm",
    )
    recovery_cols = aliased_columns(
        reading_time="date",
        after_bpm="heart_rate_min_bpm",
        drop_bpm="peak_bpm - heart_rate_min_bpm",
    )
    return post_workout_df.select(*_INTERVAL_KEY, "peak_bpm", *recovery_cols)
