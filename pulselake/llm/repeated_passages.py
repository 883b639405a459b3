"""Remove repeated passages with a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted by most-significant-digit passes, only as deep as the window; the groups that are still
tied are exactly the repeated windows. One row per suffix would be many times the size of the corpus, so the
sort is partitioned by *anchor* (minimizer): the minimum hash among a window's substrings of a fixed length.
Equal windows always share an anchor, and adjacent ones usually do. The algorithm has three steps.

1. Count the runs of windows per anchor. A run whose anchor occurs only once needs no further work.
2. Shuffle the bytes of the other runs to their anchor's bucket, and sort the suffixes within each bucket.
3. A skewed (``crowded``) anchor is salted across several buckets, whose windows have not been compared with
   each other yet. Each such bucket emits its deduplicated windows, and the steps repeat on those with longer,
   more selective anchors.

Hashes are only used to partition windows. Equality is always decided by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulselake.functions.sql import aliased_columns, quoted, union_all, with_columns
from pulselake.llm.arrays import GOLDEN_GAMMA, sliding_uint64, expand_counts
from pulselake.llm.batches import (
    Columns,
    lists_by_row,
    map_groups,
    to_numpy_columns,
    apply_text_udf,
)
from pulselake.llm.columns import (
    let,
    merge_spans,
    split_around_spans,
    unique_column_name,
    utf8_bytes,
    with_struct_fields,
)
from pulselake.sources.workspace import Store, materialize, scratch_tables

WINDOW_BYTES = 200
BUCKET_RUNS = 512

# Anchors are computed in blocks of this many windows to keep the arrays in the CPU cache.
_WINDOWS_PER_BLOCK = 2**15
# A fragment is a whole document, or a substring starting at offset ``base`` that a skewed bucket emitted.
_DOCUMENT_KEY = ["key_hash", "text_hash"]
_FRAGMENT_KEY = [*_DOCUMENT_KEY, "base"]
_RUNS_SCHEMA = "runs array<struct<anchor: long, start: int, windows: int, weight: int>>"
# A row is a repeated span if ``data`` is null, and otherwise a fragment for the next iteration.
_SORTED_SCHEMA = "key_hash long, text_hash long, start int, end int, data binary"


def remove_repeated_passages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_BYTES,
    bucket_runs: int = BUCKET_RUNS,
) -> DataFrame:
    """Add ``removed``, the maximal ``(start, end)`` spans of repeated bytes, and ``remaining``, the other bytes.

    A byte of the UTF-8 text is repeated if it lies in a ``window``-byte substring that also occurs elsewhere, in
    the same text or another. All occurrences are removed. This may split a character, so ``remaining`` is binary.

    Nothing is removed from null or short texts, and duplicate rows count as repeats. ``key`` only spreads duplicate
    texts across tasks and may be null or non-unique. ``bucket_runs`` never changes the result.
    """
    if window < 1 or bucket_runs < 2:
        raise ValueError("window must be at least 1, and bucket_runs at least 2")
    join_key = unique_column_name(docs, "identity")
    spans_col = unique_column_name(docs, "spans")
    join_key_expr = f"struct(xxhash64({quoted(key)}) AS key_hash, xxhash64({utf8_bytes(text)}) AS text_hash)"
    docs = with_columns(docs, **{join_key: join_key_expr})
    fragments_df = docs.selectExpr(
        f"{join_key}.*", "0 AS base", f"{utf8_bytes(text)} AS data"
    )
    spans_df = _find_repeated_spans(fragments_df, window, bucket_runs).selectExpr(
        "struct(key_hash, text_hash)", "spans"
    )
    joined_df = docs.join(spans_df.toDF(join_key, spans_col), join_key, "left")
    removed = f"nvl({spans_col}, array())"
    remaining = f"CAST(array_join(CAST({split_around_spans(utf8_bytes(text), removed)} AS ARRAY<STRING>), '') AS BINARY)"
    return with_columns(joined_df, removed=removed, remaining=remaining).drop(
        join_key, spans_col
    )


def group_equal_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes, using eight-byte digits.

    A suffix is dropped as soon as it is known to be unique. Returns the remaining suffixes, as indices into
    ``starts`` in sorted order, and a mask marking the first of each group.
    """
    words = sliding_uint64(data)
    indices = np.arange(len(starts))
    is_group_start = indices == 0
    for offset in range(0, depth, 8):
        if not len(indices):
            break
        digits = words[starts[indices] + offset].byteswap() >> (
            8 * max(0, offset + 8 - depth)
        )
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(group_ids[-1] + 1, bool)
        needs_split[
            group_ids[1:][~is_group_start[1:] & (digits[1:] != digits[:-1])]
        ] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        order = to_sort[np.argsort(digits[to_sort])]
        order = order[np.argsort(group_ids[order], kind="stable")]
        indices[to_sort], digits[to_sort] = indices[order], digits[order]
        is_group_start[1:] |= digits[1:] != digits[:-1]
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        indices = indices[is_tied]
        is_group_start = is_group_start[is_tied]
    return indices, is_group_start


def _find_repeated_spans(
    fragments_df: DataFrame, window: int, bucket_runs: int
) -> DataFrame:
    # ``slack`` is the window length minus the anchor length.
    span_dfs, slack = [], window * 3 // 4
    with scratch_tables(fragments_df.sparkSession) as store:
        while True:
            pieces_df = _find_candidate_pieces(
                fragments_df.filter(f"length(data) >= {window}"),
                window,
                slack,
                bucket_runs,
                store,
            )
            sorted_df = store(
                map_groups(
                    pieces_df,
                    ["bucket"],
                    partial(_sort_buckets, window),
                    _SORTED_SCHEMA,
                )
            )
            span_dfs.append(sorted_df.filter("data IS NULL"))
            fragments_df = sorted_df.filter("data IS NOT NULL").selectExpr(
                *_DOCUMENT_KEY, "start AS base", "data"
            )
            if fragments_df.isEmpty():
                break
            slack //= 16
        spans_df = (
            union_all(span_dfs)
            .groupBy(*_DOCUMENT_KEY)
            .agg(*aliased_columns(spans="collect_set(struct(start, end))"))
        )
        return materialize(
            with_columns(spans_df, spans=merge_spans("spans")), "repeated-spans"
        )


def _find_candidate_pieces(
    fragments_df: DataFrame, window: int, slack: int, bucket_runs: int, store: Store
) -> DataFrame:
    """Return the bytes and assigned sort bucket of every run that may contain a repeated window."""
    runs_df = store(
        with_struct_fields(
            fragments_df,
            apply_text_udf(
                partial(_split_into_runs, window, slack), "data", _RUNS_SCHEMA
            ),
        ).drop("data")
    )
    runs_df = runs_df.selectExpr(*_FRAGMENT_KEY, "inline(runs)")
    repeated_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(*aliased_columns(weight="sum(weight)"))
        .filter("weight > 1")
    )
    repeated_anchors_df = store(
        repeated_anchors_df.selectExpr(
            "anchor", f"ceil(weight / {bucket_runs}) AS buckets"
        )
    )
    bucket_expr = (
        "xxhash64(anchor, pmod(xxhash64(key_hash, text_hash, base, start), buckets))"
    )
    candidate_runs = f"collect_set(struct(start, windows, {bucket_expr} AS bucket, buckets > 1 AS crowded))"
    candidate_runs = store(
        runs_df.join(repeated_anchors_df, "anchor")
        .groupBy(*_FRAGMENT_KEY)
        .agg(*aliased_columns(runs=candidate_runs))
    )
    piece_expr = (
        "struct(run.bucket AS bucket, run.crowded AS crowded, base + run.start AS start, "
        f"substring(whole, run.start + 1, run.windows + {window - 1}) AS data)"
    )
    pieces_expr = let(f"transform(runs, run -> {piece_expr})", whole="data")
    return fragments_df.join(candidate_runs, _FRAGMENT_KEY).selectExpr(
        *_DOCUMENT_KEY, f"inline({pieces_expr})"
    )


def _compute_anchors(
    data: bytes, window: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each window of ``data``, and whether the window's last substring has that hash."""
    anchor_length = window - slack
    width = min(8, anchor_length)
    hashes = sliding_uint64(data)[: len(data) - width + 1] & np.uint64(256**width - 1)
    while width < anchor_length:
        step = min(width, anchor_length - width)
        mixed = hashes[:-step] * GOLDEN_GAMMA
        hashes = (mixed ^ (mixed >> 29)) + hashes[step:]
        width = width + step
    min_hashes = hashes = hashes * GOLDEN_GAMMA
    n_covered = 1
    while n_covered <= slack:
        step = min(n_covered, slack + 1 - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes.view(np.int64), hashes[slack:] == min_hashes


def _iter_anchor_changes(
    data: bytes, window: int, slack: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per block, the positions where the anchor changes, the new anchors, and the positions where it recurs."""
    previous_anchor = None
    for block_start in range(0, len(data) - window + 1, _WINDOWS_PER_BLOCK):
        anchors, ends_with_anchor = _compute_anchors(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + window - 1],
            window,
            slack,
        )
        changed = np.r_[anchors[0] != previous_anchor, anchors[1:] != anchors[:-1]]
        yield block_start + np.flatnonzero(changed), anchors[
            changed
        ], block_start + np.flatnonzero(ends_with_anchor & ~changed)
        previous_anchor = anchors[-1]


def _split_into_runs(window: int, slack: int, texts: list[bytes]) -> Columns:
    """Split each text into runs of at most ``slack + 1`` windows. Texts must be at least one window long.

    A run can contain two equal windows only if its anchor recurs within it; such a run has weight 2.
    """
    changes = zip(*_iter_anchor_changes(b"".join(texts), window, slack), strict=True)
    change_positions, anchors, repeat_positions = map(np.concatenate, changes)
    text_offsets = np.cumsum([0, *map(len, texts)])
    stops = text_offsets[1:] - window + 1
    bounds = np.sort(np.concatenate([change_positions, text_offsets[:-1], stops]))
    text_ids = np.searchsorted(text_offsets[:-1], bounds[:-1], "right") - 1
    lengths = np.diff(bounds) * (bounds[:-1] < stops[text_ids])
    segment_ids, run_indices = expand_counts((lengths + slack) // (slack + 1))
    starts = bounds[segment_ids] + run_indices * (slack + 1)
    text_ids = text_ids[segment_ids]
    ends = np.minimum(starts + slack + 1, bounds[segment_ids + 1])
    runs = {
        "anchor": anchors[np.searchsorted(change_positions, starts, "right") - 1],
        "start": starts - text_offsets[text_ids],
        "windows": ends - starts,
        "weight": 1
        + (
            np.searchsorted(repeat_positions, ends)
            > np.searchsorted(repeat_positions, starts, "right")
        ),
    }
    return [lists_by_row(text_ids, pa.record_batch(runs).to_struct_array(), len(texts))]


def _sort_buckets(
    window: int, batch: pa.RecordBatch, _bounds: np.ndarray
) -> Iterator[Columns]:
    """Sort the suffixes in a batch of buckets. Duplicate pieces are sorted once, but every occurrence counts."""
    key_hashes, text_hashes, doc_offsets, is_skewed = to_numpy_columns(
        batch, *_DOCUMENT_KEY, "start", "crowded"
    )
    encoded = batch["data"].dictionary_encode()
    pieces = encoded.dictionary.to_pylist()
    row_piece_ids = encoded.indices.to_numpy()
    _, first_rows, piece_counts = np.unique(
        row_piece_ids, return_index=True, return_counts=True
    )
    piece_offsets = np.cumsum([0, *map(len, pieces)])
    piece_ids, window_offsets = expand_counts(
        np.maximum(np.diff(piece_offsets) - window + 1, 0)
    )
    duplicate_indices, is_group_start = group_equal_suffixes(
        b"".join(pieces), piece_offsets[piece_ids] + window_offsets, window
    )

    is_repeated = piece_counts[piece_ids] > 1
    is_repeated[duplicate_indices] = True
    span_piece_ids, starts, ends = _merge_consecutive_windows(
        is_repeated, piece_ids, window_offsets, window
    )
    bounds = np.searchsorted(span_piece_ids, np.arange(len(pieces) + 1))
    rows, span_indices = expand_counts(np.diff(bounds)[row_piece_ids])
    span_indices += bounds[row_piece_ids[rows]]
    starts, ends = (
        doc_offsets[rows] + starts[span_indices],
        doc_offsets[rows] + ends[span_indices],
    )
    yield key_hashes[rows], text_hashes[rows], starts, ends, pa.nulls(len(rows))

    needs_recheck = is_skewed[first_rows][piece_ids]
    needs_recheck[duplicate_indices[~is_group_start]] = False
    span_piece_ids, starts, ends = _merge_consecutive_windows(
        needs_recheck, piece_ids, window_offsets, window
    )
    rows = first_rows[span_piece_ids]
    data = [
        pieces[piece_id][start:end]
        for piece_id, start, end in zip(span_piece_ids, starts, ends, strict=True)
    ]
    yield key_hashes[rows], text_hashes[rows], doc_offsets[rows] + starts, doc_offsets[
        rows
    ] + ends, data


def _merge_consecutive_windows(
    mask: np.ndarray, piece_ids: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Merge consecutive windows selected by ``mask`` into byte spans, and return their piece ids, starts and ends."""
    is_continuation = mask & np.r_[False, mask[:-1]] & (offsets > 0)
    is_start = mask & ~is_continuation
    is_end = mask & ~np.r_[is_continuation[1:], False]
    return piece_ids[is_start], offsets[is_start], offsets[is_end] + window
