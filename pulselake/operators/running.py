"""Running aggregates and ranks over groups too large for the single task a window function would use.

Each group is split into range buckets of consecutive rows. Each bucket is sorted independently, preceded
by a carry-in row holding the aggregate of all earlier buckets. A task therefore processes either one
bucket of a group, or one summary row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.sources.workspace import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def add_range_buckets(
    rows: DataFrame, *, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows by ``keys`` and ``order`` into similarly sized buckets, adding the bucket id as ``stretch``.

    Boundaries follow the data distribution, so even a burst from one account is spread evenly. They are
    sampled and could change on recomputation, so the result is materialized.
    """
    range_partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(
        with_columns(range_partitioned, stretch="spark_partition_id()"), "stretches"
    )


def add_running_aggregate(
    rows: DataFrame,
    agg_func: str,
    value: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``agg_func(value)`` over each group's preceding rows (``earlier``) and over the whole group (``overall``).

    ``agg_func`` must be able to re-aggregate its partial results: sum, min or max. The rows need a bucket
    id column, ``stretch``, that is non-decreasing along ``order``.
    """
    group_keys = ", ".join(keys)
    input_rows = with_columns(rows, _value=value, _is_own="true")
    bucket_totals = input_rows.groupBy(*keys, "stretch").agg(
        *aliased_columns(_total=f"{agg_func}(_value)")
    )
    carry_in_rows = bucket_totals.select(
        *keys,
        "stretch",
        *aliased_columns(
            _value=f"{agg_func}(_total) OVER (PARTITION BY {group_keys} ORDER BY stretch {_PRECEDING_ROWS_FRAME})",
            _overall=f"{agg_func}(_total) OVER (PARTITION BY {group_keys})",
            _is_own="false",
        ),
    )
    bucket_window = f"(PARTITION BY {group_keys}, stretch ORDER BY _is_own, {', '.join(order)} {_PRECEDING_ROWS_FRAME})"
    accumulated = with_columns(
        input_rows.unionByName(carry_in_rows, allowMissingColumns=True),
        earlier=f"{agg_func}(_value) OVER {bucket_window}",
        overall=f"first(_overall) OVER {bucket_window}",
    )
    return accumulated.filter("_is_own").drop("_value", "_overall", "_is_own")


def cumulative_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the cumulative frequency distribution of the numeric column ``value`` within each group.

    Returns one row per group and non-null value, with its frequency (``copies``), the count of smaller rows
    (``below``) and the group's ``total``. These give exact percentiles and ranks without collecting a group.
    """
    value_counts = (
        rows.filter(f"{value} IS NOT NULL")
        .groupBy(*keys, value)
        .agg(*aliased_columns(copies="count(*)"))
    )
    # Counting removes skew from repeated values, so fixed log-scale buckets about 0.4% wide are sufficient.
    bucketed = with_columns(
        value_counts, stretch=f"floor(signum({value}) * log1p(abs({value})) * 256)"
    )
    running_counts = add_running_aggregate(
        bucketed, "sum", "copies", keys=keys, order=[value]
    )
    return running_counts.select(
        *keys,
        value,
        "copies",
        *aliased_columns(below="coalesce(earlier, 0)", total="overall"),
    )
