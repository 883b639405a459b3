"""Detect benchmark contamination in documents with Wu-Manber multi-pattern matching.

Matching is word-level, and the patterns are the n-grams (windows) of the benchmark items. A cursor reads the
last block of words of a potential match, and a shift table gives the distance it can skip. When the shift is
zero, the suffix and prefix block hashes select a bucket of windows, which are verified word by word.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from pulselake.functions.sql import aliased_columns, quoted, union_all, with_columns
from pulselake.llm.arrays import GOLDEN_GAMMA, expand_counts
from pulselake.llm.batches import Columns, lists_by_row, apply_text_udf
from pulselake.llm.columns import flatten_struct, unique_column_name, utf8_bytes
from pulselake.llm.words import Words
from pulselake.sources.workspace import materialize, scratch_tables

NGRAM_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# Bytes of benchmark text per search table; the table takes about fifteen times as much memory.
PART_BYTES = 2**22

_BLOCK_WORDS = 2
# Number of words each cursor scans. All cursors advance together in one vectorized step.
_LANE_WORDS = 128
_HITS_SCHEMA = "n_words long, hit_words array<int>, items array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = NGRAM_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``items`` and ``contaminated``, given ``benchmark(item_id, text)``.

    A window is ``window`` consecutive words of an item, or all the words of a shorter item (see ``Words``).
    ``hit_words`` lists the zero-based positions of the words covered by any matching window, and ``items``
    lists the ids of the matched items as sorted strings. A document is contaminated if it has at least one
    match and matches cover at least ``threshold_percent`` percent of its words.

    Null texts are treated as empty in both inputs. Item ids are deduplicated; an item with a null id still
    matches but isn't listed. A benchmark larger than ``part_bytes`` is split into parts, with one scan per part.
    """
    hits_col = unique_column_name(docs, "found")
    return flatten_struct(
        _with_benchmark_hits(
            docs, benchmark, hits_col, text, window, threshold_percent, part_bytes
        ),
        hits_col,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = NGRAM_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    hits_col = unique_column_name(docs, "found")
    flagged_df = _with_benchmark_hits(
        docs, benchmark, hits_col, text, window, threshold_percent, part_bytes
    )
    return flagged_df.filter(f"NOT {hits_col}.contaminated").drop(hits_col)


class WuManberTable:
    """Wu-Manber shift and hash tables for windows of a single length."""

    def __init__(
        self, items: Words, word_ids: np.ndarray, starts: np.ndarray, length: int
    ) -> None:
        self.length = length
        self._block = min(_BLOCK_WORDS, length)
        self._slot_bits = max(16, (8 * len(items)).bit_length())
        self._shifts = np.full(
            2**self._slot_bits, length - self._block + 1, np.min_scalar_type(length)
        )
        for shift in range(length - self._block, -1, -1):
            self._shifts[self._slots(items, starts + length - 1 - shift)] = shift

        windows = sliding_window_view(word_ids, length)[starts]
        windows, unique_indices, inverse = np.unique(
            windows, axis=0, return_index=True, return_inverse=True
        )
        buckets = self._buckets_of(items, starts[unique_indices])
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._windows = windows[order]
        window_indices, self._items = _distinct_pairs(
            np.argsort(order)[inverse], items.owners()[starts]
        )
        self._item_bounds = np.searchsorted(window_indices, np.arange(len(windows) + 1))

    def candidates(self, words: Words) -> np.ndarray:
        """Return the start positions of candidate matches: spans with a zero shift and a matching bucket."""
        cursors = np.arange(self.length - 1, len(words), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        starts = np.concatenate(candidate_ends) - self.length + 1
        starts = starts[
            starts + self.length
            <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
        ]
        buckets = self._buckets_of(words, starts)
        return starts[
            self._buckets[np.searchsorted(self._buckets[:-1], buckets)] == buckets
        ]

    def confirm(
        self, words: Words, word_ids: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Verify candidates against the windows in their buckets; yield match positions and window indices."""
        buckets = self._buckets_of(words, starts)
        window_indices, bucket_ends = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        while len(starts):
            is_match = (
                sliding_window_view(word_ids, self.length)[starts]
                == self._windows[window_indices]
            ).all(axis=1)
            yield starts[is_match], window_indices[is_match]
            pending = ~is_match & (window_indices + 1 < bucket_ends)
            starts = starts[pending]
            window_indices = window_indices[pending] + 1
            bucket_ends = bucket_ends[pending]

    def items_of(
        self, text_indices: np.ndarray, window_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (text, window) pairs into (text, item) pairs, one per item that contains the window."""
        text_indices, window_indices = _distinct_pairs(text_indices, window_indices)
        pair_indices, offsets = expand_counts(
            self._item_bounds[window_indices + 1] - self._item_bounds[window_indices]
        )
        return (
            text_indices[pair_indices],
            self._items[self._item_bounds[window_indices[pair_indices]] + offsets],
        )

    def _block_hashes(self, words: Words, block_ends: np.ndarray) -> np.ndarray:
        return (
            words.hashes[block_ends - self._block + 1] * GOLDEN_GAMMA
            ^ words.hashes[block_ends]
        )

    def _slots(self, words: Words, block_ends: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, block_ends) >> (64 - self._slot_bits)

    def _buckets_of(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Build bucket keys from both the suffix and prefix block hashes, since many windows share a suffix."""
        suffix_hashes = self._block_hashes(words, starts + self.length - 1)
        return (
            suffix_hashes << 32
            | self._block_hashes(words, starts + self._block - 1) >> 32
        )


class BenchmarkMatcher:
    """Matches texts against benchmark windows, with one table per length so short items don't limit the shifts."""

    def __init__(self, ids: list[str | None], texts: list[bytes], window: int) -> None:
        items = Words(texts)
        self._ids = pa.array(ids, pa.string())
        self._vocabulary = {}
        word_ids = [
            self._vocabulary.setdefault(word, len(self._vocabulary))
            for word in items.spelled(slice(None))
        ]
        word_ids = np.array(word_ids, np.int32)
        lengths = np.minimum(items.counts, window)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices, offsets = expand_counts(
                np.where(lengths == length, items.counts - length + 1, 0)
            )
            self._tables.append(
                WuManberTable(
                    items, word_ids, items.bounds[item_indices] + offsets, length
                )
            )

    def __call__(self, texts: list[bytes]) -> Columns:
        words = Words(texts)
        text_indices = words.owners()
        hit_mask = np.zeros(len(words), bool)
        word_ids = np.full(len(words), -1, np.int32)
        matches = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            candidates = table.candidates(words)
            candidate_positions = np.flatnonzero(
                _mark_windows(np.zeros_like(hit_mask), candidates, table.length)
            )
            word_ids[candidate_positions] = [
                self._vocabulary.get(word, -1)
                for word in words.spelled(candidate_positions)
            ]
            for starts, window_indices in table.confirm(words, word_ids, candidates):
                _mark_windows(hit_mask, starts, table.length)
                matches.append(table.items_of(text_indices[starts], window_indices))
        matched_texts, matched_items = _distinct_pairs(*np.concatenate(matches, axis=1))
        hit_positions = np.flatnonzero(hit_mask)
        return (
            words.counts,
            lists_by_row(
                text_indices[hit_positions],
                hit_positions - words.bounds[text_indices[hit_positions]],
                len(texts),
            ),
            lists_by_row(matched_texts, self._ids.take(matched_items), len(texts)),
        )


def _mark_windows(mask: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    for offset in range(length):
        mask[starts + offset] = True
    return mask


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 2**32)


def _build_searches(
    benchmark: DataFrame, text: str, window: int, part_bytes: int
) -> tuple[int, Iterator[Column]]:
    """Return the number of benchmark parts and an iterator that lazily builds each part's search expression."""
    items = benchmark.selectExpr(
        "CAST(item_id AS STRING) AS id", f"{utf8_bytes('text')} AS text"
    ).distinct()
    num_parts = max(
        1,
        math.ceil(
            items.selectExpr("nvl(sum(length(text)), 0)").first()[0] / part_bytes
        ),
    )

    def build_search(part: int) -> Column:
        part_items = items.filter(
            f"length(text) > 0 AND pmod(xxhash64(id, text), {num_parts}) = {part}"
        ).collect()
        matcher = BenchmarkMatcher(
            [item.id for item in part_items],
            [bytes(item.text) for item in part_items],
            window,
        )
        return apply_text_udf(matcher, text, _HITS_SCHEMA)

    return num_parts, map(build_search, range(num_parts))


def _with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    hits_col: str,
    text: str,
    window: int,
    threshold_percent: int,
    part_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    num_parts, searches = _build_searches(benchmark, text, window, part_bytes)
    hits_df = docs.withColumn(hits_col, next(searches))
    hit_words_expr = f"{hits_col}.hit_words"
    items_expr = f"{hits_col}.items"
    digest_col = unique_column_name(docs, "digest")
    extra_hits_col = unique_column_name(docs, "more")
    if num_parts > 1:
        extra_hits_df = _find_additional_hits(
            docs.select(quoted(text)), text, searches
        ).toDF(digest_col, extra_hits_col)
        hits_df = with_columns(hits_df, **{digest_col: _text_digest(text)}).join(
            extra_hits_df, digest_col, "left"
        )
        hit_words_expr = f"sort_array(array_union({hit_words_expr}, nvl({extra_hits_col}.hit_words, array())))"
        items_expr = f"concat({items_expr}, nvl({extra_hits_col}.items, array()))"
    result_expr = (
        f"named_struct('n_words', {hits_col}.n_words, 'hit_words', {hit_words_expr}, "
        f"'items', sort_array(array_compact(array_distinct({items_expr}))), "
        f"'contaminated', size({hit_words_expr}) > 0 AND 100L * size({hit_words_expr}) >= {threshold_percent} * {hits_col}.n_words)"
    )
    return with_columns(hits_df, **{hits_col: result_expr}).drop(
        digest_col, extra_hits_col
    )


def _find_additional_hits(
    texts: DataFrame, text: str, searches: Iterator[Column]
) -> DataFrame:
    """Run ``searches`` and aggregate the hits by text digest. Only texts with hits are stored."""
    with scratch_tables(texts.sparkSession) as store:
        part_dfs = (
            texts.select(
                *aliased_columns(digest=_text_digest(text)), search.alias("hits")
            )
            for search in searches
        )
        hits_df = union_all(
            store(part_df.filter("size(hits.hit_words) > 0").distinct())
            for part_df in part_dfs
        )
        agg_fields = ", ".join(
            f"flatten(collect_list(hits.{field})) AS {field}"
            for field in ("hit_words", "items")
        )
        return materialize(
            hits_df.groupBy("digest").agg(
                *aliased_columns(hits=f"struct({agg_fields})")
            ),
            "benchmark-hits",
        )


def _text_digest(text: str) -> str:
    return f"unhex(sha2({utf8_bytes(text)}, 256))"
