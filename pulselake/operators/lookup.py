"""Joins for large inputs with skewed keys or a low match rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.sql import aliased_columns, with_columns

# Maximum number of 64-bit words, one per row, that ``split_by_bloom_filter`` broadcasts.
_FILTER_WORDS = 2**19


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equivalent to ``rows.join(lookup_df, keys, how)``, but lets Spark split skewed keys across tasks.

    Adaptive query execution broadcasts ``lookup_df`` if it is small, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, but a DataFrame just grouped by ``keys``
    would reuse its partitioning. Adding a redundant join key forces a new shuffle.
    """
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if mismatched_keys := [key for key in keys if row_types[key] != lookup_types[key]]:
        raise TypeError(
            f"the keys {mismatched_keys} must have the same type on both sides"
        )
    redundant_key = f"hash({', '.join(keys)})"
    left, right = (with_columns(df, _key=redundant_key) for df in (rows, lookup_df))
    return left.join(right, [*keys, "_key"], how).drop("_key")


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and possible matches; only the latter need a join.

    Rows are checked against a broadcast Bloom filter of the ``keys`` in ``lookup_df``, without being shuffled.
    The filter's size is bounded, so many millions of keys only raise the false positive rate.
    """

    def add_bloom_columns(df: DataFrame) -> DataFrame:
        mask_expr = "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
        hashed = with_columns(df, _hash=f"xxhash64({', '.join(keys)})")
        return with_columns(
            hashed,
            _word=f"pmod(shiftright(_hash, 12), {_FILTER_WORDS})",
            _bits=mask_expr,
        )

    row_types = dict(rows.dtypes)
    lookup_keys = lookup_df.select(
        *aliased_columns(
            **{key: f"try_cast({key} AS {row_types[key]})" for key in keys}
        )
    )
    bloom_filter = (
        add_bloom_columns(lookup_keys)
        .groupBy("_word")
        .agg(*aliased_columns(_set="bit_or(_bits)"))
    )
    probed = add_bloom_columns(rows).join(F.broadcast(bloom_filter), "_word", "left")
    may_match = "(nvl(_set, 0) & _bits) = _bits"
    return probed.filter(f"NOT ({may_match})").select(rows.columns), probed.filter(
        may_match
    ).select(rows.columns)


def bloom_semi_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Equivalent to ``rows.join(lookup_df, keys, "semi")``, but prunes most non-matching rows before the shuffle."""
    return split_by_bloom_filter(rows, lookup_df, keys)[1].join(
        lookup_df, list(keys), "semi"
    )
