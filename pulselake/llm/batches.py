"""Helpers for running NumPy code over Arrow batches in bounded chunks.

Functions passed to these helpers return their results as a sequence of columns in schema order.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulselake.llm.columns import utf8_bytes

Columns = Sequence[pa.Array | np.ndarray | Sequence]

CHUNK_BYTES = 2**19


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch of texts into chunks of about ``CHUNK_BYTES`` without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.unique((lengths.cumsum() - lengths) // CHUNK_BYTES, return_index=True)[
        1
    ]
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[[list[bytes]], Columns], text_col: str, schema: str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of ``text_col`` and return a struct column, without a shuffle."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                yield _to_record_batch(
                    func(texts[chunk].to_pylist()), arrow_schema
                ).to_struct_array()

    # Catalyst would inline a deterministic UDF into every filter on its result, evaluating it twice.
    return F.arrow_udf(process_batches, schema).asNondeterministic()(
        F.expr(utf8_bytes(text_col))
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns, skipping empty batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            if len(columns[0]):
                yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group rows by integer ``keys`` and apply ``func`` to batches of complete groups.

    ``func`` receives a batch and ``bounds``, where group i is ``batch[bounds[i]:bounds[i + 1]]``.
    For millions of small groups this is much cheaper than one call per group. The caller must limit group size.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        last_group = None
        for batch in batches:
            batch = (
                batch if last_group is None else pa.concat_batches([last_group, batch])
            )
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            group_starts = np.flatnonzero(np.r_[True, key_changed])
            if len(group_starts) > 1:
                yield from func(batch[: group_starts[-1]], group_starts)
            last_group = batch[group_starts[-1] :]
        if last_group is not None:
            yield from func(last_group, np.array([0, len(last_group)]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def lists_by_row(
    owners: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.Array:
    """Group ``values`` into a list column. ``owners`` holds each value's row index and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
