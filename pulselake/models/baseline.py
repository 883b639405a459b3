"""Estimate each account's baseline minimum heart rate using sigma clipping.

Each iteration removes values more than three standard deviations from the mean of the remaining values,
until no outliers are left. The inliers always form a contiguous range, so an account's state is just the
``low`` and ``high`` bounds, the count (``kept``), the ``mean`` and the sum of squared deviations (``squares``).

Iterations operate on counts of distinct values, with one Spark job per iteration over the accounts that have
not yet converged. An account's values are never collected into a single task.
"""

from pyspark.sql import DataFrame

from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.operators.lookup import skew_aware_join
from pulselake.sources.workspace import Store, materialize, scratch_tables

_CLIP_SIGMAS = 3
_ACCOUNT_KEY = ("account_id",)


def _is_outlier(value_expr: str) -> str:
    """Build the outlier predicate without a square root or division, so values exactly on the threshold are kept."""
    return f"pow({value_expr} - state.mean, 2) * (state.kept - 1) > {_CLIP_SIGMAS**2} * state.squares"


def _is_inlier(value_expr: str) -> str:
    return f"{value_expr} >= state.low AND {value_expr} <= state.high AND NOT ({_is_outlier(value_expr)})"


_HAS_OUTLIERS = f"({_is_outlier('state.low')} OR {_is_outlier('state.high')})"


def compute_clipped_baseline(readings_df: DataFrame) -> DataFrame:
    """Return the sigma-clipped mean and standard deviation of the minimum heart rate, one row per account."""
    grouped_rates = readings_df.filter("heart_rate_min_bpm IS NOT NULL").groupBy(
        "account_id", *aliased_columns(bpm="heart_rate_min_bpm")
    )
    with scratch_tables(readings_df.sparkSession) as store:
        clipped_df = materialize(
            _sigma_clip(
                store(grouped_rates.agg(*aliased_columns(copies="count(*)"))), store
            ),
            "baselines",
        )
    return clipped_df.selectExpr(
        "account_id",
        "readings",
        "state.kept",
        "state.passes AS rounds",
        "state.mean AS baseline_bpm",
        "sqrt(try_divide(state.squares, state.kept - 1)) AS spread_bpm",
    )


def _aggregate_clipping_state(counts_df: DataFrame, iteration: int) -> DataFrame:
    """Aggregate (bpm, copies) value counts into each account's clipping state."""
    means_df = counts_df.groupBy("account_id").agg(
        *aliased_columns(mean="sum(bpm * copies) / sum(copies)")
    )
    state_expr = f"""struct(min(bpm) AS low, max(bpm) AS high, sum(copies) AS kept,
                       mean, sum(copies * pow(bpm - mean, 2)) AS squares, {iteration} AS passes)"""
    return (
        skew_aware_join(counts_df, means_df, _ACCOUNT_KEY)
        .groupBy("account_id", "mean")
        .agg(*aliased_columns(state=state_expr))
        .drop("mean")
    )


def _sigma_clip(counts_df: DataFrame, store: Store) -> DataFrame:
    iteration = 0
    state_df = store(
        with_columns(
            _aggregate_clipping_state(counts_df, iteration), readings="state.kept"
        )
    )
    while not (unconverged_df := state_df.filter(_HAS_OUTLIERS)).isEmpty():
        iteration += 1
        inliers_df = (
            skew_aware_join(counts_df, unconverged_df, _ACCOUNT_KEY)
            .filter(_is_inlier("bpm"))
            .select(counts_df.columns)
        )
        updated_df = _aggregate_clipping_state(inliers_df, iteration).join(
            unconverged_df.drop("state"), "account_id"
        )
        state_df = store(
            updated_df.unionByName(state_df.filter(f"NOT {_HAS_OUTLIERS}"))
        )
    return state_df
