"""Account-level and population-level reports on health readings."""

from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics import days, population, sketches, trends
from pulselake.plans.lake import Lake
from pulselake.sources.tables import HEALTH_READINGS, WORKOUT_SESSIONS
from pulselake.sources.workspace import write_table


def daily_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by account and day, regardless of export granularity."""
    return days.aggregate_daily_health(HEALTH_READINGS.read(spark, data_dir))


def daily_activity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine daily health and workout totals, including the share of active energy from workouts."""
    return days.build_activity_overview(
        HEALTH_READINGS.read(spark, data_dir), WORKOUT_SESSIONS.read(spark, data_dir)
    )


def weekly_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare calorie intake and expenditure per account and week, with a running balance."""
    return trends.compute_energy_balance(HEALTH_READINGS.read(spark, data_dir))


def rolling_health_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 28-day rolling means and the week-over-week change in daily active energy."""
    return trends.compute_energy_trends(HEALTH_READINGS.read(spark, data_dir))


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily active energy series per account, interpolating gaps of up to a week."""
    return trends.interpolate_daily_energy(HEALTH_READINGS.read(spark, data_dir))


def low_heart_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when an account's minimum heart rate is well above its recent median."""
    return trends.flag_elevated_min_heart_rates(HEALTH_READINGS.read(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and heart rate by weekday and hour."""
    return population.aggregate_by_weekday_and_hour(
        HEALTH_READINGS.read(spark, data_dir)
    )


def daily_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations between daily energy, distance and heart rate."""
    return population.compute_metric_correlations(HEALTH_READINGS.read(spark, data_dir))


def account_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, counting accounts that still deliver exports as retained."""
    return population.compute_weekly_retention(
        HEALTH_READINGS.read(spark, data_dir), WORKOUT_SESSIONS.read(spark, data_dir)
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per day and use the sketches to estimate daily, weekly and monthly active accounts."""
    readings_df = HEALTH_READINGS.read(spark, data_dir)
    sessions_df = WORKOUT_SESSIONS.read(spark, data_dir)
    sketches_df = sketches.build_daily_account_sketches(readings_df, sessions_df)
    return sketches.estimate_active_accounts(
        write_table(sketches_df, Lake.empty(spark).report("daily_account_sketches"))
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of each health metric across all accounts to show typical ranges."""
    return sketches.estimate_metric_quantiles(HEALTH_READINGS.read(spark, data_dir))
