"""Reports on workout sessions."""

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics import achievements, exercise, sketches, workouts
from pulselake.sources.tables import HEALTH_READINGS, WORKOUT_SESSIONS


def workout_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up workouts by type at monthly, yearly and overall levels, with subtotals."""
    return workouts.build_period_rollup(WORKOUT_SESSIONS.read(spark, data_dir))


def workout_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact session duration percentiles for each workout type."""
    return workouts.compute_duration_percentiles(WORKOUT_SESSIONS.read(spark, data_dir))


def frequent_workout_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of workout types recorded by an account in the same week."""
    return workouts.find_frequent_itemsets(WORKOUT_SESSIONS.read(spark, data_dir))


def approx_frequent_workout_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's frequent workout types among a long tail of custom names, with approximate counts."""
    return sketches.estimate_frequent_types(WORKOUT_SESSIONS.read(spark, data_dir))


def workout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's streaks of consecutive workout days and identify the longest."""
    return achievements.find_workout_streaks(WORKOUT_SESSIONS.read(spark, data_dir))


def personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each new personal distance record per account and workout type."""
    return achievements.find_distance_records(WORKOUT_SESSIONS.read(spark, data_dir))


def monthly_distance_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten accounts by distance for each month and workout type."""
    return achievements.build_distance_leaderboard(
        WORKOUT_SESSIONS.read(spark, data_dir)
    )


def training_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's fitness and fatigue as exponentially weighted averages of daily workout energy."""
    return achievements.compute_training_load(WORKOUT_SESSIONS.read(spark, data_dir))


def merge_overlapping_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping sessions, such as a workout recorded by two devices, to avoid double-counting time."""
    return exercise.merge_overlapping_sessions(WORKOUT_SESSIONS.read(spark, data_dir))


def readings_during_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the health readings taken during each workout to cross-check its metrics."""
    return exercise.aggregate_workout_readings(
        WORKOUT_SESSIONS.read(spark, data_dir), HEALTH_READINGS.read(spark, data_dir)
    )


def heart_rate_after_workout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure heart rate recovery as the drop to the first reading within two hours after each workout."""
    return exercise.compute_heart_rate_recovery(
        WORKOUT_SESSIONS.read(spark, data_dir), HEALTH_READINGS.read(spark, data_dir)
    )
