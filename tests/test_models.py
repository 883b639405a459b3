"""Tests that check models against brute-force reference implementations and held-out data."""

import datetime as dt
import logging
import statistics
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pandas as pd
import pytest

from pulselake.analytics.achievements import compute_training_load
from pulselake.models.baseline import compute_clipped_baseline
from pulselake.models.clustering import build_activity_profiles, cluster_profiles
from pulselake.models.energy import estimate_energy, fit_energy_models
from pulselake.models.forecast import forecast_energy
from pulselake.models.unusual_days import score_daily_anomalies
from pulselake.models.workout_types import TypeClassifier
from pulselake.queries import models
from pulselake.sources.tables import HEALTH_READINGS, WORKOUT_SESSIONS
from tests.comparing import assert_same_rows, run_sql
from tests.rows import make_df, make_reading, make_workout_session, values

FIRST_DAY = dt.date(2025, 1, 1)
DAILY_ENERGY_SQL = """
    SELECT account_id, date::DATE AS day, sum(active_energy_kj) * 0.239::DOUBLE AS kcal
    FROM health_readings WHERE date IS NOT NULL AND active_energy_kj IS NOT NULL GROUP BY ALL
"""
IS_TRAINING = "coalesce(workout_type IS NOT NULL AND start < '2025-01-18', false)"


def day(offset: int) -> str:
    return str(FIRST_DAY + dt.timedelta(days=offset))


def compute_exact_clipped_stats(rates: list[float]) -> tuple:
    inlier_counts = Counter(map(Fraction, rates))
    iterations = 0
    while True:
        count = inlier_counts.total()
        mean = (
            sum(rate * frequency for rate, frequency in inlier_counts.items()) / count
        )
        sum_of_squares = sum(
            (rate - mean) ** 2 * frequency for rate, frequency in inlier_counts.items()
        )
        outliers = [
            rate
            for rate in inlier_counts
            if (rate - mean) ** 2 * (count - 1) > 9 * sum_of_squares
        ]
        if not outliers:
            return (
                len(rates),
                count,
                iterations,
                float(mean),
                (sum_of_squares / (count - 1)) ** 0.5 if count > 1 else None,
            )
        iterations += 1
        for rate in outliers:
            del inlier_counts[rate]


def assert_clipped_stats(result, rates_by_account: dict[int, list[float]]) -> None:
    actual = {account: tuple(stats) for account, *stats in values(result)}
    assert actual == {
        account: pytest.approx(compute_exact_clipped_stats(rates))
        for account, rates in rates_by_account.items()
    }


def test_baselines_match_exact_sigma_clipping(spark, data_dir):
    rates_sql = """SELECT account_id, list(heart_rate_min_bpm) FROM health_readings
               WHERE heart_rate_min_bpm IS NOT NULL GROUP BY ALL"""
    rates_by_account = dict(zip(*run_sql(rates_sql, data_dir).to_pydict().values()))
    assert_clipped_stats(
        models.robust_heart_rate_baseline(spark, data_dir), rates_by_account
    )


def test_sigma_clipping_handles_multiple_iterations_and_boundary_values(spark):
    rates = {
        1: [60],
        2: [0.1] * 7,
        3: [60] * 17 + [59, 61],
        4: [59, 60, 61] * 10 + [0, 10**3, 10**4, 10**5],
    }
    rows = [
        make_reading(None, account, heart_rate_min_bpm=rate)
        for account in rates
        for rate in rates[account]
    ]
    readings_df = make_df(spark, HEALTH_READINGS, [*rows, make_reading(None, 5)])
    assert_clipped_stats(compute_clipped_baseline(readings_df), rates)


def test_clustering_converges_and_is_no_worse_than_peak_hour_bucketing(spark, data_dir):
    energy_sql = """SELECT account_id, hour(date) AS hour, sum(active_energy_kj) AS kj FROM health_readings
                WHERE date IS NOT NULL AND active_energy_kj > 0 GROUP BY ALL"""
    hourly_energy = (
        run_sql(energy_sql, data_dir)
        .to_pandas()
        .pivot(index="account_id", columns="hour", values="kj")
    )
    hourly_energy = hourly_energy.reindex(columns=range(24)).loc[
        lambda df: df.count(axis=1) >= 6
    ]
    result = (
        models.cluster_activity_profiles(spark, data_dir)
        .toPandas()
        .set_index("account_id")
        .sort_index()
    )
    assert result.active_hours.to_dict() == hourly_energy.count(axis=1).to_dict()
    assert set(result.cluster) == set(range(min(4, len(hourly_energy))))
    if hourly_energy.empty:
        return

    profiles = hourly_energy.fillna(0).div(hourly_energy.sum(axis=1), axis=0)

    def compute_squared_distances(labels: pd.Series) -> pd.Series:
        return ((profiles - profiles.groupby(labels).transform("mean")) ** 2).sum(
            axis=1
        )

    np.testing.assert_allclose(
        result.squared_distance, compute_squared_distances(result.cluster), atol=1e-12
    )
    assert (
        result.squared_distance.sum()
        <= compute_squared_distances(profiles.idxmax(axis=1) // 6).sum() + 1e-12
    )
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    min_squared_distances = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (result.squared_distance <= min_squared_distances + 1e-12).mean() >= 0.99


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_distinct_profiles_with_same_peak_hour_get_separate_clusters(spark, kinds):
    rows = [
        make_reading(
            f"2025-01-30 0{hour}",
            account,
            active_energy_kj=(account + 1) * (1 + account % kinds if hour else 9),
        )
        for account in range(12)
        for hour in range(6)
    ]
    result = cluster_profiles(
        build_activity_profiles(make_df(spark, HEALTH_READINGS, rows))
    ).toPandas()
    assert result.cluster.nunique() == kinds and result.squared_distance.max() < 1e-20


def test_single_outlier_does_not_force_distinct_clusters_to_merge(spark):
    peak_hours = [2] + [7, 13, 16, 20] * 10
    rows = [
        make_reading(
            f"2025-01-30 {hour:02}",
            account,
            active_energy_kj=20 if hour == peak_hour else 1,
        )
        for account, peak_hour in enumerate(peak_hours)
        for hour in range(24)
    ]
    result = cluster_profiles(
        build_activity_profiles(make_df(spark, HEALTH_READINGS, rows))
    )
    assert values(result.groupBy("cluster").count(), "count") == [
        (10,),
        (10,),
        (10,),
        (11,),
    ]


def test_energy_models_match_numpy_least_squares(spark, data_dir):
    valid_sessions_sql = r"""
        SELECT workout_type, start < '2025-01-18' AS trains, active_energy_kcal AS kcal, 1 AS one,
               epoch(try_cast(duration AS INTERVAL)) / 60 AS minutes, minutes * avg_heart_rate_bpm AS beats
        FROM workout_sessions
        WHERE regexp_full_match(duration, '\d+:[0-5]\d:[0-5]\d') AND minutes > 0 AND minutes < 1440
    """
    expected = {}
    for workout_type, rows in (
        run_sql(valid_sessions_sql, data_dir)
        .drop_null()
        .to_pandas()
        .groupby("workout_type")
    ):
        features = rows[["one", "minutes", "beats"]]
        if (
            rows.trains.sum() >= 30
            and np.linalg.matrix_rank(features[rows.trains]) == 3
        ):
            coefficients = np.linalg.lstsq(
                features[rows.trains], rows.kcal[rows.trains]
            )[0]
            rmse = ((rows.kcal - features @ coefficients) ** 2).groupby(
                rows.trains
            ).mean() ** 0.5
            split_counts = rows.trains.sum(), (~rows.trains).sum()
            expected[workout_type] = pytest.approx(
                (*split_counts, *coefficients, rmse[True], rmse.get(False)), rel=1e-8
            )
    assert {
        workout_type: tuple(stats)
        for workout_type, *stats in values(models.fit_workout_energy(spark, data_dir))
    } == expected


def test_missing_energy_is_imputed_only_for_types_with_a_unique_fit(spark):
    def make_workouts(workout_type: str, count: int, minutes_fn, bpm_fn) -> list[dict]:
        return [
            make_workout_session(
                day(0),
                f"00:{minutes_fn(n)}:00",
                workout_type,
                avg_heart_rate_bpm=bpm_fn(n),
            )
            | {
                "active_energy_kcal": 5
                + 2 * minutes_fn(n)
                + 0.03 * minutes_fn(n) * bpm_fn(n)
            }
            for n in range(count)
        ]

    rows = [
        *make_workouts("varied", 30, lambda n: 10 + n, lambda n: 100 + n % 7),
        *make_workouts("too few", 29, lambda n: 10 + n, lambda n: 100 + n % 7),
        *make_workouts("one rate", 30, lambda n: 10 + n, lambda n: 101.1),
        *make_workouts("one length", 30, lambda n: 17, lambda n: 100 + n),
        make_workout_session(None, "00:20:00", "varied", avg_heart_rate_bpm=100),
        make_workout_session(None, "00:20:00", "varied"),
        make_workout_session(None, "00:20:00", "one rate", avg_heart_rate_bpm=100),
    ]
    sessions_df = make_df(spark, WORKOUT_SESSIONS, rows)
    models_df = fit_energy_models(sessions_df, dt.date.max)
    assert values(models_df) == [
        pytest.approx(("varied", 30, 0, 5, 2, 0.03, 0, None), abs=1e-5)
    ]
    estimates = values(
        estimate_energy(sessions_df, models_df),
        "workout_type",
        "round(estimated_kcal, 6)",
    )
    assert estimates == [("one rate", None), ("varied", None), ("varied", 105)]


def test_estimates_include_every_session_with_missing_energy(spark, data_dir):
    missing_energy_sql = """SELECT account_id, workout_type, start, duration, avg_heart_rate_bpm
                 FROM workout_sessions WHERE active_energy_kcal IS NULL"""
    estimates_df = models.estimate_missing_workout_energy(spark, data_dir)
    assert_same_rows(
        estimates_df.drop("estimated_kcal"), run_sql(missing_energy_sql, data_dir)
    )


def test_classifier_labels_every_session_outside_training_set(spark, data_dir):
    result = models.classify_untyped_workouts(spark, data_dir)
    assert_same_rows(
        result.drop("predicted_type"),
        run_sql(f"FROM workout_sessions WHERE NOT {IS_TRAINING}", data_dir),
    )
    training_rows = run_sql(f"FROM workout_sessions WHERE {IS_TRAINING}", data_dir)
    label_counts = Counter(training_rows["workout_type"].to_pylist())
    eligible_labels = {
        label
        for label, count in label_counts.items()
        if count * 100 >= label_counts.total()
    }
    assert {label for (label,) in values(result, "predicted_type")} <= (
        eligible_labels or {None}
    )


def test_holdout_accuracy_exceeds_threshold_and_is_logged(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, "pulselake"):
        holdout_df = (
            models.classify_untyped_workouts(spark, sample_dir)
            .toPandas()
            .dropna(subset="workout_type")
        )
    is_correct = holdout_df.predicted_type == holdout_df.workout_type
    assert is_correct.mean() > 0.85
    assert f"recognised {is_correct.sum()} of" in caplog.text


def test_predictions_ignore_existing_label_and_handle_invalid_inputs(spark):
    swim_label = "Swim's ${name}"
    training_rows = [
        make_workout_session(day(0), step_count=3000 + n) for n in range(9)
    ] + [make_workout_session(day(0), workout_type=swim_label)] * 5
    classifier = TypeClassifier.fit(make_df(spark, WORKOUT_SESSIONS, training_rows))
    rows = [
        make_workout_session(
            None, workout_type=swim_label, step_count=3100, account_id=1
        ),
        make_workout_session(None, workout_type=None, step_count=3100, account_id=2),
        make_workout_session(None, None, "Run", account_id=3),
        make_workout_session(
            None, "00:00:00", None, step_count=-1, distance_km=0, account_id=4
        ),
    ]
    predictions_df = classifier.predict(make_df(spark, WORKOUT_SESSIONS, rows))
    assert values(predictions_df, "account_id", "predicted_type") == [
        (1, "Run"),
        (2, "Run"),
        (3, swim_label),
        (4, swim_label),
    ]


def test_forecasts_cover_eligible_accounts_and_beat_naive_baseline(spark, data_dir):
    expected_sql = f"""
        WITH days AS ({DAILY_ENERGY_SQL}),
        accounts AS (
          SELECT account_id, DATE '2025-01-24' + unnest(range(1, 8))::INT AS day, count(*)::INT AS history_days,
                 avg(kcal) AS mean_kcal, arg_max(kcal, days.day) AS last_kcal
          FROM days WHERE days.day <= '2025-01-24' GROUP BY account_id HAVING count(*) >= 14 AND avg(kcal) > 0
        )
        SELECT account_id, day AS forecast_date, history_days, kcal AS actual_kcal, mean_kcal, last_kcal
        FROM accounts LEFT JOIN days USING (account_id, day)
    """
    expected = run_sql(expected_sql, data_dir)
    result = models.forecast_active_energy(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("predicted_kcal"),
        expected.drop_columns(["mean_kcal", "last_kcal"]),
    )
    rows = result.drop_columns("actual_kcal").to_pandas().merge(expected.to_pandas())
    assert (np.isfinite(rows.predicted_kcal) & (rows.predicted_kcal >= 0)).all()
    scaled_errors = (
        rows[["predicted_kcal", "last_kcal"]]
        .sub(rows.actual_kcal, axis=0)
        .abs()
        .div(rows.mean_kcal, axis=0)
    )
    model_error, naive_error = scaled_errors.sum()
    assert model_error <= 0.8 * naive_error


def test_forecasts_capture_weekend_seasonality_without_data_leakage(spark):
    def run_forecast(*future_readings: dict) -> list[float]:
        history = [
            make_reading(day(n), active_energy_kj=3000 if n % 7 in (3, 4) else 1000)
            for n in range(24)
        ]
        result = forecast_energy(
            make_df(spark, HEALTH_READINGS, [*history, *future_readings]),
            dt.date(2025, 1, 24),
        )
        return [kcal for _, kcal in values(result, "forecast_date", "predicted_kcal")]

    saturday, sunday, *weekdays = run_forecast()
    assert saturday == sunday > 2 * statistics.mean(weekdays)
    assert run_forecast(make_reading(day(24), active_energy_kj=1e9)) == run_forecast()


def test_training_load_matches_daily_recurrence_over_decades(spark):
    rng = Random(2)
    loads = {
        offset: rng.uniform(1, 2000)
        for offset in rng.sample(range(-22_000, 1000), 3000)
    }
    expected, fitness, fatigue = [], 0.0, 0.0
    for offset in range(min(loads), max(loads) + 1):
        load = loads.get(offset, 0)
        fitness = (fitness * 41 + load) / 42
        fatigue = (fatigue * 6 + load) / 7
        if load:
            expected.append((fitness, fatigue))
    rows = [
        make_workout_session(day(offset), active_energy_kcal=load)
        for offset, load in loads.items()
    ]
    actual = values(
        compute_training_load(make_df(spark, WORKOUT_SESSIONS, rows)),
        "activity_date",
        "fitness",
        "fatigue",
    )
    np.testing.assert_allclose([row[1:] for row in actual], expected, rtol=1e-12)


def test_only_injected_anomalies_are_flagged(spark):
    rng = Random(3)

    def make_daily_reading(
        account: int,
        offset: int,
        energy_scale: float,
        distance_scale: float,
        bpm: int | None = None,
    ) -> dict:
        metrics = {
            "active_energy_kj": 2000 * account * energy_scale,
            "walking__running_distance_km": 6 * account * distance_scale,
        }
        bpm = 50 * account + rng.randrange(3) if bpm is None else bpm
        return make_reading(day(offset), account, heart_rate_min_bpm=bpm, **metrics)

    normal_readings = [
        make_daily_reading(account, n, *[rng.uniform(0.7, 1.4)] * 2)
        for account in (1, 2)
        for n in range(5, 60)
    ]
    anomalies = [
        make_daily_reading(1, 0, 5, 4),
        make_daily_reading(1, 1, 0.8, 1.8),
        make_daily_reading(2, 2, 1, 1, bpm=50),
    ]
    long_walk = make_daily_reading(1, 3, 1.8, 1.8)
    sensor_fault = make_daily_reading(1, 4, 1, 1, bpm=0)
    new_account_reading = make_daily_reading(3, 0, 9, 9)
    readings_df = make_df(
        spark,
        HEALTH_READINGS,
        [
            *normal_readings,
            *anomalies,
            long_walk,
            sensor_fault,
            new_account_reading,
            make_reading(None),
        ],
    )
    scores_df = score_daily_anomalies(
        readings_df,
        make_df(
            spark,
            WORKOUT_SESSIONS,
            [make_workout_session(day(20), "05:00:00"), make_workout_session(day(21))],
        ),
    )
    assert values(
        scores_df.where("is_unusual"),
        "account_id",
        "string(activity_date)",
        "main_measure",
        "direction",
    ) == [
        (1, day(0), "active_kcal", "above"),
        (1, day(1), "distance_km", "above"),
        (1, day(20), "workout_minutes", "above"),
        (2, day(2), "min_bpm", "below"),
    ]
    assert values(scores_df.where("score IS NULL"), "account_id") == [(3,)]


def test_every_day_with_a_reading_or_a_workout_is_scored(spark, data_dir):
    active_days_sql = """SELECT account_id, date::DATE AS activity_date FROM health_readings WHERE date IS NOT NULL
              UNION SELECT account_id, start::DATE FROM workout_sessions WHERE start IS NOT NULL"""
    scores = models.detect_unusual_days(spark, data_dir).toArrow()
    assert_same_rows(
        scores.select(["account_id", "activity_date"]),
        run_sql(active_days_sql, data_dir),
    )
