"""Jobs that fit and apply models to the cleaned history."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from pulselake.models import baseline, clustering, energy, forecast, unusual_days
from pulselake.models.workout_types import TypeClassifier, split_train_test
from pulselake.plans.lake import Lake
from pulselake.sources.tables import HEALTH_READINGS, WORKOUT_SESSIONS
from pulselake.sources.workspace import write_table

logger = logging.getLogger(__name__)

# Default cutoffs: the first day of the test set and the last day of history available to a forecast.
DEFAULT_TEST_FROM = dt.date(2025, 1, 18)
DEFAULT_LAST_KNOWN_DAY = dt.date(2025, 1, 24)


def robust_heart_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's baseline low heart rate by iteratively removing outliers until none remain."""
    return baseline.compute_clipped_baseline(HEALTH_READINGS.read(spark, data_dir))


def cluster_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into four clusters by hourly activity profile."""
    return clustering.cluster_profiles(
        clustering.build_activity_profiles(HEALTH_READINGS.read(spark, data_dir))
    )


def fit_workout_energy(
    spark: SparkSession, data_dir: str, test_from: dt.date = DEFAULT_TEST_FROM
) -> DataFrame:
    """Regress energy on duration and heart rate for each workout type and report test set errors."""
    return energy.fit_energy_models(WORKOUT_SESSIONS.read(spark, data_dir), test_from)


def estimate_missing_workout_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing workout energy using per-type models fitted to all sessions with known energy."""
    sessions_df = WORKOUT_SESSIONS.read(spark, data_dir)
    return energy.estimate_energy(
        sessions_df, energy.fit_energy_models(sessions_df, dt.date.max)
    )


def classify_untyped_workouts(
    spark: SparkSession, data_dir: str, test_from: dt.date = DEFAULT_TEST_FROM
) -> DataFrame:
    """Train a workout type classifier on earlier sessions, predict the rest, and report accuracy on labeled ones."""
    lake = Lake.empty(spark)
    train_df, scoring_df = split_train_test(
        WORKOUT_SESSIONS.read(spark, data_dir), test_from
    )
    classifier = TypeClassifier.fit(train_df)
    predictions_df = write_table(
        classifier.predict(scoring_df), lake.report("predicted_types")
    )
    accuracy_df = write_table(
        classifier.accuracy(predictions_df), lake.report("type_accuracy")
    )
    correct_count, test_count = accuracy_df.selectExpr(
        "coalesce(sum(correct), 0)", "coalesce(sum(sessions), 0)"
    ).first()
    logger.info(
        "recognised %d of %d held-out sessions; see %s",
        correct_count,
        test_count,
        lake.report("type_accuracy"),
    )
    return predictions_df


def forecast_active_energy(
    spark: SparkSession, data_dir: str, last_day: dt.date = DEFAULT_LAST_KNOWN_DAY
) -> DataFrame:
    """Forecast each account's daily active energy for the seven days after ``last_day``, alongside actuals."""
    return forecast.forecast_energy(HEALTH_READINGS.read(spark, data_dir), last_day)


def detect_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score days against each account's baseline energy, heart rate, distance and workouts, and report deviations."""
    return unusual_days.score_daily_anomalies(
        HEALTH_READINGS.read(spark, data_dir), WORKOUT_SESSIONS.read(spark, data_dir)
    )
