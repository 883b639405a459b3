"""Model workout energy from duration and heart rate, with one least-squares regression per workout type.

The model is ``energy = intercept + per_minute * minutes + per_beat * beats``. Means and covariances
determine both the coefficients and the errors, so all types are fitted and evaluated in one aggregation.
"""

import datetime as dt
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from pulselake.analytics.workouts import filter_valid_sessions
from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.functions.times import (
    duration_seconds,
    midnight_literal,
    seconds_to_minutes,
)
from pulselake.operators.lookup import skew_aware_join

_VARIABLES = ("minutes", "beats", "kcal")

# Minutes and beats are treated as collinear, with no unique fit, if 1 - r^2 between them is below this.
_COLLINEARITY_TOLERANCE = 1e-12

_HAS_VALID_FEATURES = "minutes > 0 AND minutes < 24 * 60 AND beats IS NOT NULL"


def _with_features(sessions: DataFrame) -> DataFrame:
    duration_df = with_columns(
        sessions, minutes=seconds_to_minutes(duration_seconds("duration"))
    )
    return with_columns(duration_df, beats="minutes * avg_heart_rate_bpm")


def _rmse(split: str) -> str:
    """Build the root mean squared error expression from the moments in the struct column ``split``."""
    bias = f"{split}.kcal - intercept - per_minute * {split}.minutes - per_beat * {split}.beats"
    variance = f"""{split}.kcal_kcal - 2 * (per_minute * {split}.minutes_kcal + per_beat * {split}.beats_kcal)
                   + per_minute * per_minute * {split}.minutes_minutes + per_beat * per_beat * {split}.beats_beats
                   + 2 * per_minute * per_beat * {split}.minutes_beats"""
    return f"sqrt(greatest({variance}, 0) + pow({bias}, 2))"


def fit_energy_models(
    sessions: DataFrame, test_from: dt.date, min_rows: int = 30
) -> DataFrame:
    """Fit one model per type with at least ``min_rows`` sessions before ``test_from``; test on the later sessions."""
    valid_df = _with_features(filter_valid_sessions(sessions)).filter(
        f"{_HAS_VALID_FEATURES} AND active_energy_kcal IS NOT NULL"
    )
    moments = ", ".join(
        [
            "count(*) AS n",
            "min(minutes) < max(minutes) AND min(beats) < max(beats) AS varies",
            *(f"avg({name}) AS {name}" for name in _VARIABLES),
            *(
                f"covar_pop({a}, {b}) AS {a}_{b}"
                for a, b in combinations_with_replacement(_VARIABLES, 2)
            ),
        ]
    )
    moments_df = (
        valid_df.withColumnRenamed("active_energy_kcal", "kcal")
        .groupBy(
            "workout_type",
            *aliased_columns(trains=f"start < {midnight_literal(test_from)}"),
        )
        .agg(*aliased_columns(moments=f"struct({moments})"))
        .groupBy("workout_type")
        .agg(
            *aliased_columns(
                train="max(if(trains, moments, NULL))",
                test="max(if(trains, NULL, moments))",
            )
        )
    )
    variance_product = "minutes_minutes * beats_beats"
    determinant = f"({variance_product} - minutes_beats * minutes_beats)"
    has_unique_solution = (
        f"varies AND {determinant} > {_COLLINEARITY_TOLERANCE} * {variance_product}"
    )
    slopes_df = with_columns(
        moments_df.select("*", "train.*").filter(
            f"n >= {min_rows} AND {has_unique_solution}"
        ),
        per_minute=f"(minutes_kcal * beats_beats - beats_kcal * minutes_beats) / {determinant}",
        per_beat=f"(beats_kcal * minutes_minutes - minutes_kcal * minutes_beats) / {determinant}",
    )
    models_df = with_columns(
        slopes_df, intercept="kcal - per_minute * minutes - per_beat * beats"
    )
    return models_df.select(
        "workout_type",
        *aliased_columns(train_rows="train.n", test_rows="coalesce(test.n, 0)"),
        *("intercept", "per_minute", "per_beat"),
        *aliased_columns(train_rmse=_rmse("train"), test_rmse=_rmse("test")),
    )


def estimate_energy(sessions: DataFrame, models: DataFrame) -> DataFrame:
    """Estimate energy for sessions missing it. The estimate is null without valid features or a model for the type."""
    missing_energy_df = skew_aware_join(
        _with_features(sessions.filter("active_energy_kcal IS NULL")),
        models,
        ["workout_type"],
        "left",
    )
    estimate_expr = "greatest(intercept + per_minute * minutes + per_beat * beats, 0)"
    return missing_energy_df.select(
        *("account_id", "workout_type", "start", "duration", "avg_heart_rate_bpm"),
        *aliased_columns(
            estimated_kcal=f"if({_HAS_VALID_FEATURES} AND intercept IS NOT NULL, {estimate_expr}, NULL)"
        ),
    )
