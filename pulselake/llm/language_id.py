"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored
with one bit per language in every slot, so the AND of an n-gram's slots is the bitmask of all languages that
contain it. Counting each bit over a text gives the hit counts for all languages in one pass. A filter with a
higher fill ratio has more false positives, so the counts are corrected for that before picking the highest.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pulselake.functions.sql import aliased_columns, quoted, with_columns
from pulselake.llm.arrays import GOLDEN_GAMMA, iter_partial_counts
from pulselake.llm.batches import (
    CHUNK_BYTES,
    Columns,
    iter_chunk_slices,
    map_batches,
    to_numpy_columns,
    apply_text_udf,
)
from pulselake.llm.columns import unique_column_name, with_struct_fields
from pulselake.llm.sampling import sample_by_label
from pulselake.sources.workspace import scratch_tables

UNDETERMINED = "und"
SAMPLE_ROWS = 5000
MIN_SCORE = 0.2
SLOT_BITS = 20

ORDERS = (2, 3, 4, 5)
PROBES = 2
# An n-gram is typical of a language if its relative frequency there is at least a quarter of that in any other.
_DOMINANCE_RATIO = 4
# During counting, the low bits of an n-gram's hash store its language label; the probes use the high bits.
_LANGUAGE_BITS = 9
_OTHER, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Language i uses bit ``i % 8`` of the bytes in ``slots[i // 8]``. ``languages`` is sorted by descending frequency.
    """

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, ngram_hashes: np.ndarray) -> Iterator[np.ndarray]:
        """For each group of eight languages, yield a bitmask per n-gram of the filters that contain it."""
        probes = _probe_indices(ngram_hashes, self.slots.shape[1])
        return (
            np.bitwise_and.reduce([plane.take(probe) for probe in probes])
            for plane in self.slots
        )

    def shares(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hit rate per language, corrected for false positives, and its n-gram count."""
        bit_table = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        hits = np.zeros((len(texts), len(self.slots), 8))
        totals = np.zeros(len(texts), np.int64)
        for counts, ngram_hashes in _iter_ngram_hashes(texts):
            totals += counts
            row_offsets = np.repeat(256 * np.arange(len(texts)), counts)
            for plane, masks in enumerate(self.masks(ngram_hashes)):
                hits[:, plane] += (
                    np.bincount(
                        row_offsets + masks, minlength=256 * len(texts)
                    ).reshape(-1, 256)
                    @ bit_table
                )
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return (
            np.clip(
                (hit_rates - self.false_positive_rates)
                / (1 - self.false_positive_rates),
                0,
                1,
            ),
            totals,
        )

    def __call__(self, texts: list[bytes]) -> Columns:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores, totals = self.shares(texts)
        predicted_labels = np.where(
            totals > 0, scores.argmax(axis=1), len(self.languages)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(
            predicted_labels
        ), scores.max(axis=1)


def fit_language_filters(
    training_df: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
    slot_bits: int = SLOT_BITS,
) -> LanguageFilters:
    """Fit filters for up to 512 languages on about ``sample_rows`` distinct texts each, ignoring nulls.

    Each filter has ``2 ** slot_bits`` slots. A minimum frequency limits its n-grams to a quarter of that number,
    which bounds both the size of the task that builds it and its false-positive rate.
    """
    if PROBES * slot_bits > 64 - _LANGUAGE_BITS:
        raise ValueError("slot_bits is too large")
    examples = training_df.selectExpr(
        f"{quoted(language)} AS label", f"{quoted(text)} AS text"
    )
    languages, sample = sample_by_label(examples, sample_rows, 2**_LANGUAGE_BITS)

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**slot_bits, bool)
        bits[
            np.concatenate(
                _probe_indices(ngrams["gram"].to_numpy().view(np.uint64), len(bits))
            )
        ] = True
        return pa.table(
            {"label": ngrams["label"][:1], "filled": [np.packbits(bits).tobytes()]}
        )

    with scratch_tables(training_df.sparkSession) as store:
        counts = store(
            map_batches(sample, _count_ngrams, "key long, n long")
            .groupBy("key")
            .agg(*aliased_columns(n="sum(n)"))
        )
        typical_ngrams = _select_typical_ngrams(counts, most=2**slot_bits // 4)
        filter_rows = (
            typical_ngrams.groupBy("label")
            .applyInArrow(build_bloom_filter, "label long, filled binary")
            .collect()
        )
    slots = np.zeros(((len(languages) + 7) // 8, 2**slot_bits), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for label, packed_bits in filter_rows:
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        slots[label // 8] |= bits << label % 8
        false_positive_rates[label] = bits.mean() ** PROBES
    return LanguageFilters(languages, slots, false_positive_rates)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's n-gram hit rate corrected for false positives.

    Null texts and texts with no letters get ``und`` and a score of 0, as do all texts if no languages were fitted.
    Ties are broken in favor of the language with more training rows, then by name.
    """
    return with_struct_fields(docs, _predict_language(filters, text))


def drop_unidentified(
    docs: DataFrame,
    filters: LanguageFilters,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows identified as a known language with a score of at least ``min_score``, unchanged.

    If the filters are empty, only texts with no letters are dropped.
    """
    if not filters.slots.any():
        return docs.filter(rf"{quoted(text)} RLIKE '\\p{{L}}'")
    prediction_col = unique_column_name(docs, "verdict")
    scored_df = docs.withColumn(prediction_col, _predict_language(filters, text))
    return scored_df.filter(
        f"{prediction_col}.lang_pred != '{UNDETERMINED}' AND {prediction_col}.score >= {min_score}D"
    ).drop(prediction_col)


def _predict_language(filters: LanguageFilters, text: str) -> Column:
    return apply_text_udf(filters, text, "lang_pred string, score double")


def _probe_indices(ngram_hashes: np.ndarray, num_slots: int) -> list[np.ndarray]:
    slot_bits = num_slots.bit_length() - 1
    return [
        (ngram_hashes << (probe * slot_bits) >> (64 - slot_bits)).view(np.int64)
        for probe in range(PROBES)
    ]


def _iter_ngram_hashes(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of per-text n-gram counts and the corresponding hashes, in text order.

    N-grams are taken from lowercased, space-padded words and never span two words. A word is a run of letters
    and combining marks; a text with no letters has no n-grams.
    """
    lowercase_texts = [text.decode(errors="replace").lower() for text in texts]
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in lowercase_texts)])
    codepoints = np.frombuffer(
        " ".join(["", *lowercase_texts, " " * max(ORDERS)]).encode("utf-32-le"), "<u4"
    )
    categories = np.zeros(codepoints.max() + 1, np.uint8)
    for codepoint in np.flatnonzero(np.bincount(codepoints)).tolist():
        categories[codepoint] = {"L": _LETTER, "M": _MARK}.get(
            unicodedata.category(chr(codepoint))[0], _OTHER
        )
    categories = categories.take(codepoints)
    in_word = categories != _OTHER
    in_word[: text_offsets[-1]] &= np.repeat(
        np.maximum.reduceat(categories, text_offsets[:-1]) == _LETTER,
        np.diff(text_offsets),
    )
    for chunk_start in range(0, text_offsets[-1], CHUNK_BYTES // 4):
        size = min(CHUNK_BYTES // 4, text_offsets[-1] - chunk_start)
        word_mask = in_word[chunk_start : chunk_start + size + max(ORDERS)]
        char_codes = (
            codepoints[chunk_start : chunk_start + len(word_mask)] * word_mask
        ).astype(np.uint64) + 1
        hashes = char_codes[:size] * GOLDEN_GAMMA
        same_word = np.ones(size, bool)
        for order in range(2, max(ORDERS) + 1):
            hashes = (
                (hashes ^ (hashes >> 32)) + char_codes[order - 1 : size + order - 1]
            ) * GOLDEN_GAMMA
            if order in ORDERS:
                starts = np.flatnonzero(
                    same_word & (word_mask[:size] | word_mask[1 : size + 1])
                )
                yield np.diff(
                    np.searchsorted(starts, text_offsets - chunk_start)
                ), hashes.take(starts)
            same_word &= word_mask[order - 1 : size + order - 1]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_keys() -> Iterator[np.ndarray]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            labels = to_numpy_columns(chunk, "label")[0].astype(np.uint64)
            for counts, ngram_hashes in _iter_ngram_hashes(chunk["text"].to_pylist()):
                yield ngram_hashes >> _LANGUAGE_BITS << _LANGUAGE_BITS | np.repeat(
                    labels, counts
                )

    return iter_partial_counts(iter_keys())


def _select_typical_ngrams(counts: DataFrame, most: int) -> DataFrame:
    """Return ``label`` and ``gram`` for each language's typical n-grams.

    Each n-gram needs a relative frequency of at least ``1 / most``, which limits a label to ``most`` rows.
    """
    label_mask = 2**_LANGUAGE_BITS - 1
    counts = counts.selectExpr(
        f"key & {label_mask} AS label", f"key & ~{label_mask}L AS gram", "n"
    )
    totals = counts.groupBy("label").agg(*aliased_columns(total="sum(n)"))
    frequencies = with_columns(
        counts.join(totals.hint("broadcast"), "label"), rate="n / total"
    ).filter(f"rate * {most} >= 1")
    frequencies = with_columns(
        frequencies, highest="max(rate) OVER (PARTITION BY gram)"
    )
    return frequencies.filter(f"rate * {_DOMINANCE_RATIO} >= highest").select(
        "label", "gram"
    )
