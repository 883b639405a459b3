"""Detect days on which an account deviates from its own baseline.

Each daily metric is converted to a robust z-score using the account's median and median absolute
deviation (MAD), which, unlike the mean and variance, are not distorted by the outliers being detected.
Correlations between the z-scores are then estimated across all accounts, and a day's score is its
Mahalanobis distance. A long walk that raises both energy and distance is therefore less anomalous
than the same distance without the energy.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pulselake.analytics.days import (
    ACCOUNT_DAY_KEY,
    aggregate_daily_health,
    aggregate_daily_workouts,
)
from pulselake.functions.sql import double_array_literal, aliased_columns, with_columns
from pulselake.quality.repairs import repair_readings
from pulselake.sources.workspace import materialize


class _Metric(NamedTuple):
    """``level`` is the metric's variance-stabilising transform. ``least_spread`` is a floor on the spread
    of the transformed values, so that low-variance accounts aren't flagged for trivial changes.
    """

    level: str
    least_spread: float


_METRICS = {
    "active_kcal": _Metric("ln(active_kcal + 50)", 0.25),
    "distance_km": _Metric("ln(distance_km + 0.5)", 0.25),
    "max_bpm": _Metric("max_bpm", 15),
    "min_bpm": _Metric("min_bpm", 3),
    "workout_minutes": _Metric("sqrt(workout_minutes)", 3.5),
}

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE = 1.4826

# Chi-squared critical values at 99.9%, for one to five degrees of freedom (non-null z-scores).
_CHI_SQUARED_LIMITS = (10.83, 13.82, 16.27, 18.47, 20.52)

# Shrinkage towards the identity matrix, which keeps the correlation matrix invertible.
_SHRINKAGE = 0.1


def _compute_z_scores(
    readings: DataFrame, sessions: DataFrame, min_days: int
) -> DataFrame:
    """Return each metric's value, account median (``usual_*``) and robust z-score (``z_*``) per account-day."""
    health_df = aggregate_daily_health(
        repair_readings(readings),
        *(name for name in _METRICS if name != "workout_minutes"),
    )
    joined_df = health_df.join(
        aggregate_daily_workouts(sessions), list(ACCOUNT_DAY_KEY), "full"
    )
    daily_df = with_columns(
        joined_df, workout_minutes="if(sessions IS NULL, 0, workout_minutes)"
    )

    account_window = "OVER (PARTITION BY account_id)"
    baseline_exprs, z_score_exprs = {}, {}
    for name, (transformed, min_spread) in _METRICS.items():
        baseline_exprs[f"usual_{name}"] = f"median({name}) {account_window}"
        baseline_exprs[f"z_{name}"] = (
            f"if(count({name}) {account_window} >= {min_days}, {transformed} - median({transformed}) {account_window}, NULL)"
        )
        spread = f"greatest({_MAD_SCALE}D * median(abs(z_{name})) {account_window}, {min_spread}D)"
        z_score_exprs[f"z_{name}"] = f"z_{name} / {spread}"
    return with_columns(
        with_columns(daily_df.select(*ACCOUNT_DAY_KEY, *_METRICS), **baseline_exprs),
        **z_score_exprs,
    )


def _compute_correlation_matrix(days: DataFrame) -> np.ndarray:
    """Estimate the correlation matrix of the z-scores, clipping them to limit the influence of outliers."""
    clipped = [f"greatest(-3, least(3, coalesce(z_{name}, 0)))" for name in _METRICS]
    products = (f"coalesce(sum({a} * {b}), 0)" for a, b in product(clipped, repeat=2))
    identity = np.eye(len(_METRICS))
    moments = np.reshape(days.selectExpr(*products).first(), identity.shape) + identity
    scale = np.sqrt(np.diag(moments))
    return (1 - _SHRINKAGE) * moments / np.outer(scale, scale) + _SHRINKAGE * identity


def _precision_matrix(correlations: np.ndarray) -> str:
    """Build SQL for the row-major inverse correlation matrix of a day's non-null z-scores, with zeros elsewhere."""
    size, matrices = len(correlations), []
    for bitmask in range(2**size):
        observed = [index for index in range(size) if bitmask >> index & 1]
        inverse = np.zeros_like(correlations)
        inverse[np.ix_(observed, observed)] = np.linalg.inv(
            correlations[np.ix_(observed, observed)]
        )
        matrices.append(double_array_literal(inverse.flat))
    bitmask = " + ".join(
        f"if(z_{name} IS NULL, 0, {1 << index})" for index, name in enumerate(_METRICS)
    )
    return f"array({', '.join(matrices)})[{bitmask}]"


def score_daily_anomalies(
    readings: DataFrame, sessions: DataFrame, min_days: int = 7
) -> DataFrame:
    """Return the metrics and anomaly score for each account-day, after repairing sensor faults.

    ``score`` is the distance from the account's baseline, and ``is_unusual`` flags scores that normally
    distributed deviations would reach on fewer than one day in 1,000. ``main_measure`` is the metric that
    contributes most, ``usual_value`` is its median, and ``direction`` is 'above' or 'below'. A metric is used
    only if the account has it on at least ``min_days`` days; a day with no such metric has a null score.
    """
    z_scores_df = materialize(
        _compute_z_scores(readings, sessions, min_days), "departures"
    )
    contributions = {}
    for row, name in enumerate(_METRICS):
        terms = (
            f"precision[{row * len(_METRICS) + i}] * coalesce(z_{other}, 0)"
            for i, other in enumerate(_METRICS)
        )
        contributions[f"share_{name}"] = f"z_{name} * ({' + '.join(terms)})"
    contributions_df = with_columns(
        with_columns(
            z_scores_df,
            precision=_precision_matrix(_compute_correlation_matrix(z_scores_df)),
        ),
        **contributions,
    )

    metric_structs = (
        f"struct(share_{name} AS share, '{name}' AS name, usual_{name} AS usual, z_{name} AS z)"
        for name in _METRICS
    )
    distances_df = with_columns(
        contributions_df,
        known=" + ".join(f"int(z_{name} IS NOT NULL)" for name in _METRICS),
        squared=" + ".join(f"coalesce({column}, 0)" for column in contributions),
        main=f"greatest({', '.join(metric_structs)})",
    )
    anomaly_columns = aliased_columns(
        score="if(known > 0, sqrt(squared), NULL)",
        is_unusual=f"known > 0 AND squared > get({double_array_literal(_CHI_SQUARED_LIMITS)}, known - 1)",
        main_measure="if(squared > 0, main.name, NULL)",
        usual_value="if(squared > 0, main.usual, NULL)",
        direction="CASE WHEN main.z > 0 THEN 'above' WHEN main.z < 0 THEN 'below' END",
    )
    return distances_df.select(*ACCOUNT_DAY_KEY, *_METRICS, *anomaly_columns)
