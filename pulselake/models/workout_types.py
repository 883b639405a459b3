"""Classify a workout's type from its duration and metrics using Gaussian naive Bayes.

Totals are converted to rates, which are nearly independent within a type. Missing values are
informative too, since a swim has no steps and yoga no distance. Training is one aggregation.
"""

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pulselake.functions.sql import (
    with_columns_evaluated_once,
    aliased_columns,
    with_columns,
)
from pulselake.functions.times import duration_seconds, midnight_literal

# Log-transformed features; null for non-positive inputs.
_FEATURES = (
    "ln(seconds)",
    "ln(intensity_kcalhrkg)",
    "ln(avg_heart_rate_bpm)",
    "ln(max_heart_rate_bpm) - ln(avg_heart_rate_bpm)",
    "ln(active_energy_kcal) - ln(seconds)",
    "ln(step_count) - ln(seconds)",
    "ln(distance_km) - ln(seconds)",
)

# Every variance is smoothed with one pseudo-observation of this squared deviation.
_PRIOR_VARIANCE = 0.1

# Constant, low log-density for any value of a feature that was never observed for a workout type.
_UNSEEN_LOG_DENSITY = -3


def _with_features(sessions: DataFrame) -> DataFrame:
    duration_df = with_columns(sessions, seconds=duration_seconds("duration"))
    return with_columns_evaluated_once(
        duration_df, features=f"array({', '.join(_FEATURES)})"
    ).drop("seconds")


@dataclass(frozen=True)
class _Likelihood:
    """A feature's log-likelihood given a type: ``absent`` if null, else ``peak - steepness * (value - mean)^2``."""

    absent: float
    peak: float
    steepness: float
    mean: float

    @classmethod
    def of(cls, stats: Row, session_count: int) -> "_Likelihood":
        p_present = (stats.n + 0.5) / (session_count + 1)
        if stats.n == 0:
            return cls(
                math.log(1 - p_present),
                math.log(p_present) + _UNSEEN_LOG_DENSITY,
                0.0,
                0.0,
            )
        variance = (stats.n * stats.variance + _PRIOR_VARIANCE) / (stats.n + 1)
        return cls(
            math.log(1 - p_present),
            math.log(p_present / math.sqrt(variance)),
            0.5 / variance,
            stats.mean,
        )

    def as_sql(self) -> str:
        return f"struct({', '.join(f'{value!r}D AS {name}' for name, value in vars(self).items())})"


@dataclass(frozen=True)
class _LabelParams:
    name: str
    log_prior: float
    likelihoods: tuple[_Likelihood, ...]

    def as_sql(self) -> str:
        likelihoods = ", ".join(likelihood.as_sql() for likelihood in self.likelihoods)
        return f"struct({self.log_prior!r}D AS log_prior, array({likelihoods}) AS likelihoods)"


@dataclass(frozen=True)
class TypeClassifier:
    labels: tuple[_LabelParams, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, min_percent: int = 1) -> "TypeClassifier":
        """Fit the types with at least ``min_percent`` of the labelled sessions; at most 100 rows are collected."""
        labelled_df = train_df.filter("workout_type IS NOT NULL")
        moments = ", ".join(
            f"struct(count(features[{i}]) AS n, avg(features[{i}]) AS mean, var_pop(features[{i}]) AS variance)"
            for i in range(len(_FEATURES))
        )
        stats_df = (
            _with_features(labelled_df)
            .groupBy("workout_type")
            .agg(*aliased_columns(n="count(*)", moments=f"array({moments})"))
        )
        stats_with_total_df = stats_df.withColumn(
            "total", labelled_df.select(F.count("*")).scalar()
        )
        labels = (
            _LabelParams(
                row.workout_type,
                math.log(row.n),
                tuple(_Likelihood.of(stats, row.n) for stats in row.moments),
            )
            for row in stats_with_total_df.filter(
                f"n * 100 >= total * {min_percent}"
            ).collect()
        )
        return cls(tuple(sorted(labels, key=lambda label: label.name)))

    def predict(self, sessions: DataFrame) -> DataFrame:
        """Add the most likely label as ``predicted_type``; null only if there are no labels. No rows are dropped."""
        if not self.labels:
            return with_columns(sessions, predicted_type="string(NULL)")
        log_likelihood = "coalesce(fit.peak - fit.steepness * (value - fit.mean) * (value - fit.mean), fit.absent)"
        log_likelihoods = (
            f"zip_with(features, label.likelihoods, (value, fit) -> {log_likelihood})"
        )
        model_expr = f"array({', '.join(label.as_sql() for label in self.labels)})"
        scores_expr = f"transform({model_expr}, label -> aggregate({log_likelihoods}, label.log_prior, (sum, term) -> sum + term))"
        scored_df = with_columns(_with_features(sessions), scores=scores_expr)
        prediction = F.get(
            self._names(), F.expr("int(array_position(scores, array_max(scores))) - 1")
        )
        return scored_df.withColumn("predicted_type", prediction).drop(
            "features", "scores"
        )

    def accuracy(self, predictions: DataFrame) -> DataFrame:
        """Return the session count, number of correct predictions and accuracy for each label."""
        labelled_df = predictions.filter(
            F.array_contains(self._names(), F.col("workout_type"))
        )
        correct_count = "count_if(predicted_type = workout_type)"
        return labelled_df.groupBy("workout_type").agg(
            *aliased_columns(
                sessions="count(*)",
                correct=correct_count,
                accuracy=f"{correct_count} / count(*)",
            )
        )

    def _names(self) -> Column:
        return F.lit([label.name for label in self.labels]).cast("array<string>")


def split_train_test(
    sessions: DataFrame, test_from: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set of labelled sessions starting before ``test_from`` and a test set of all others."""
    is_train = f"workout_type IS NOT NULL AND start < {midnight_literal(test_from)}"
    return sessions.filter(is_train), sessions.filter(f"({is_train}) IS NOT TRUE")
