"""Score documents by masked pseudo-likelihood, using a network trained on the whole corpus.

Each token is masked in turn and predicted from its left and right context; a document's score is the sum of
those log-probabilities. Tokens are words, ASCII punctuation marks and newlines. Every token frequent enough to
learn from gets its own symbol, with no cap on vocabulary size. For a rare token, the network predicts a class
(its first byte), and the token is scored within that class by its corpus count. Each class reserves some
probability mass for a byte-bigram spelling model, so every token can be scored and unseen noise is penalized
per byte.

Spark counts all tokens, then trains in stages. In each stage, every task trains a copy of the weights on its
partition of that stage's documents, and a shuffle averages each weight row over the tasks that updated it.
Training runs for a single epoch.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.llm.arrays import HashIndex, expand_counts, iter_partial_counts
from pulselake.llm.batches import (
    Columns,
    iter_chunk_slices,
    lists_by_row,
    map_batches,
    apply_text_udf,
)
from pulselake.llm.columns import (
    flatten_struct,
    unique_column_name,
    utf8_bytes,
    with_struct_fields,
)
from pulselake.llm.window_network import RmsProp, WindowNetwork
from pulselake.llm.words import Words
from pulselake.sources.workspace import materialize, scratch_tables

# Each stage's share of the documents, in sixteenths, and its learning rate. Early stages are short so that
# tasks converge on a common hidden representation before they train independently for longer.
TRAINING_SCHEDULE = ((1, 0.02), (2, 0.02), (4, 0.01), (9, 0.004))

_PUNCTUATION = (string.punctuation + "\n").encode()
# Symbols below this are first-byte classes. No token starts with a zero byte, so symbol 0 pads text boundaries.
_NUM_BYTE_VALUES = 256
_TOKENS_PER_STEP = 3000
_SLICE_ROWS = 512
_SLICE_SCHEMA = "layer string, slice int, rows binary, values binary"
_PAIR_COUNTS_LAYER = "pairs"


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model with a count-based fallback for rare tokens.

    ``pair_counts[a, b]`` counts how often byte b follows byte a in rare tokens; b = 0 marks the end of a token.
    ``rare_counts(token, n)`` holds every out-of-vocabulary token in the corpus and is never collected.
    ``class_tokens`` and ``class_types`` are its sum of n and its row count, grouped by first byte.
    """

    network: WindowNetwork
    vocabulary: HashIndex
    weights: np.ndarray
    pair_counts: np.ndarray
    class_tokens: np.ndarray
    class_types: np.ndarray
    rare_counts: DataFrame | None

    def symbols(self, tokens: Words) -> np.ndarray:
        keys, inverse = np.unique(_keys(tokens), return_inverse=True)
        symbols = (keys & 0xFF).view(np.int64)
        in_vocabulary, ranks = self.vocabulary.find(keys)
        symbols[in_vocabulary] = _NUM_BYTE_VALUES + ranks
        return symbols[inverse]

    def examples(
        self, tokens: Words, symbols: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield mini-batches of contexts and targets for the tokens in ``order``. Contexts never span texts."""
        radius = self.network.reach
        positions = np.arange(len(tokens)) + radius * (tokens.owners() + 1)
        padded = np.zeros(len(tokens) + radius * len(tokens.bounds), np.int64)
        padded[positions] = symbols
        context_offsets = np.r_[-radius:0, 1 : radius + 1]
        for start in range(0, len(order), _TOKENS_PER_STEP):
            masked = positions[order[start : start + _TOKENS_PER_STEP]]
            yield np.ascontiguousarray(
                padded.take(context_offsets[:, None] + masked).T
            ), padded[masked]

    def broadcast(self) -> Broadcast:
        """Broadcast the model without ``rare_counts``, since a DataFrame can't be sent to executors."""
        return self.rare_counts.sparkSession.sparkContext.broadcast(
            replace(self, rare_counts=None)
        )


def fit_masked_model(
    docs: DataFrame,
    text: str = "text",
    network: WindowNetwork | None = None,
    schedule: Sequence[tuple[int, float]] = TRAINING_SCHEDULE,
    seed: int = 0,
    min_count: int = 5,
) -> MaskedModel:
    """Train on every token of ``docs``, including duplicate rows. With no tokens, all symbols are equally likely.

    The network grows to fit every token that occurs at least ``min_count`` times. Only that vocabulary and one
    copy of the weights are collected to the driver. The weights depend somewhat on how the rows are partitioned,
    as with any data-parallel training.
    """
    texts = docs.selectExpr(f"{utf8_bytes(text)} AS text")
    model = _init_model_from_counts(texts, network or WindowNetwork(), seed, min_count)
    first_bucket = 0
    bucket_expr = f"pmod(xxhash64(text), {sum(share for share, _ in schedule)})"
    for share, rate in schedule:
        stage_df = texts.filter(
            f"{bucket_expr} BETWEEN {first_bucket} AND {first_bucket + share - 1}"
        )
        broadcast_model = model.broadcast()
        with scratch_tables(docs.sparkSession) as store:
            _apply_updates(
                model,
                store(
                    _sum_slices(
                        map_batches(
                            stage_df,
                            partial(_train_partition, broadcast_model, rate, seed),
                            _SLICE_SCHEMA,
                        )
                    )
                ),
            )
        broadcast_model.destroy()
        first_bucket += share
    return model


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (natural log, at most 0) and ``pseudo_perplexity`` (per token).

    Garbled text has a high perplexity, and repetitive boilerplate a very low one; prose lies in between.
    A null or blank text has no tokens, a log-likelihood of 0 and a null perplexity.
    """
    digest_col = unique_column_name(docs, "digest")
    scores_col = unique_column_name(docs, "scores")
    keyed_df = with_columns(
        docs, **{digest_col: f"unhex(sha2({utf8_bytes(text)}, 256))"}
    )
    schema = "n_tokens long, predicted double, token array<long>, spelled array<double>"
    predictions_df = with_struct_fields(
        keyed_df, apply_text_udf(partial(_predict, model.broadcast()), text, schema)
    )
    with scratch_tables(docs.sparkSession) as store:
        partial_scores_df = store(
            predictions_df.select(
                digest_col, "n_tokens", "predicted", "token", "spelled"
            )
        )
        rare_df = partial_scores_df.selectExpr(
            digest_col, "inline(arrays_zip(token, spelled))"
        ).join(model.rare_counts, "token", "left")
        # Use a mean instead of a sum so that duplicate texts don't change the result.
        means_df = rare_df.groupBy(digest_col).agg(
            *aliased_columns(mean="avg(IF(n IS NULL, spelled, ln(n + exp(spelled))))")
        )
        dedup_aggs = aliased_columns(
            n_tokens="max(n_tokens)",
            predicted="max(predicted)",
            n_rare="max(size(token))",
        )
        score_expr = f"struct(n_tokens, predicted + coalesce(n_rare * mean, 0) AS log_likelihood) AS {scores_col}"
        scores_df = materialize(
            partial_scores_df.groupBy(digest_col)
            .agg(*dedup_aggs)
            .join(means_df, digest_col, "left")
            .selectExpr(digest_col, score_expr),
            "scores",
        )
    scored_df = flatten_struct(
        keyed_df.join(scores_df, digest_col, "left").drop(digest_col), scores_col
    )
    return with_columns(
        scored_df, pseudo_perplexity="exp(-try_divide(log_likelihood, n_tokens))"
    )


def _predict(shared: Broadcast, texts: list[bytes]) -> Columns:
    """Return each text's token count, partial score, rare tokens and their log pseudo-counts.

    Within its class a token has the Witten-Bell probability ``(n + reserved * spelling) / (class_tokens + reserved)``.
    The partial score omits the numerator, which is added after joining the rare token counts.
    """
    model = shared.value
    tokens = Words(texts, _PUNCTUATION)
    symbols = model.symbols(tokens)
    text_ids = tokens.owners()
    minibatches = model.examples(tokens, symbols, np.arange(len(tokens)))
    log_probs = np.concatenate(
        [
            [],
            *(
                model.network.log_probabilities(model.weights, *minibatch)
                for minibatch in minibatches
            ),
        ]
    )
    rare_indices = np.flatnonzero(symbols < _NUM_BYTE_VALUES)
    reserved = model.class_types + 1
    log_probs[rare_indices] -= np.log(model.class_tokens + reserved)[
        symbols[rare_indices]
    ]
    (token_indices, pairs), smoothed_counts = (
        _byte_pairs(tokens, symbols),
        model.pair_counts + 0.5,
    )
    pair_log_probs = np.log(
        smoothed_counts.ravel()[pairs]
        / smoothed_counts.sum(axis=1)[pairs // _NUM_BYTE_VALUES]
    )
    log_pseudo_counts = (
        np.log(reserved)[symbols[rare_indices]]
        + np.bincount(token_indices, pair_log_probs, len(tokens))[rare_indices]
    )
    group_by_text = partial(lists_by_row, text_ids[rare_indices], n_rows=len(texts))
    partial_scores = np.bincount(text_ids, log_probs, len(texts))
    return (
        tokens.counts,
        partial_scores,
        group_by_text(_keys(tokens)[rare_indices].view(np.int64)),
        group_by_text(log_pseudo_counts),
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    return (
        Words(batch["text"][chunk].to_pylist(), _PUNCTUATION)
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"])
    )


def _keys(tokens: Words) -> np.ndarray:
    """Return each token's hash with its first byte in the low 8 bits, so that counts can be grouped by class."""
    return (tokens.hashes << 8) | (tokens.heads & 0xFF)


def _byte_pairs(tokens: Words, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the rare tokens, return its token index and the bigram it forms with the next byte."""
    rare_indices = np.flatnonzero(symbols < _NUM_BYTE_VALUES)
    token_indices, offsets = expand_counts((tokens.ends - tokens.starts)[rare_indices])
    token_indices = rare_indices[token_indices]
    data = np.frombuffer(tokens.data, np.uint8)
    positions = tokens.starts[token_indices] + offsets
    return token_indices, data[positions].astype(np.int64) * _NUM_BYTE_VALUES + data[
        positions + 1
    ] * (positions + 1 < tokens.ends[token_indices])


def _init_model_from_counts(
    texts: DataFrame, network: WindowNetwork, seed: int, min_count: int
) -> MaskedModel:
    """Build the vocabulary and initialize an untrained model from the corpus's unigram counts."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return iter_partial_counts(map(_keys, _tokenize_batches(batches)))

    counts_df = (
        map_batches(texts, count_tokens, "token long, n long")
        .groupBy("token")
        .agg(*aliased_columns(n="sum(n)"))
    )
    counts_df = materialize(counts_df, "token-counts")
    keys, counts = (
        column.to_numpy()
        for column in counts_df.filter(f"n >= {min_count}").toArrow().columns
    )
    rare_df = counts_df.filter(f"n < {min_count}")
    class_counts = np.zeros((2, _NUM_BYTE_VALUES))
    class_counts_df = rare_df.groupBy(*aliased_columns(head="token & 255")).agg(
        *aliased_columns(tokens="sum(n)", types="count(*)")
    )
    for first_byte, *totals in class_counts_df.collect():
        class_counts[:, first_byte] = totals
    order = np.lexsort((keys, -counts))
    prior = np.ones(max(network.slots, _NUM_BYTE_VALUES + len(counts)))
    prior[: _NUM_BYTE_VALUES + len(counts)] += np.r_[class_counts[0], counts[order]]
    network = network.covering(prior)
    vocabulary = HashIndex(keys[order].view(np.uint64))
    weights = network.initial_weights(prior, np.random.default_rng(seed))
    return MaskedModel(
        network,
        vocabulary,
        weights,
        np.zeros((_NUM_BYTE_VALUES, _NUM_BYTE_VALUES)),
        *class_counts,
        rare_df,
    )


def _get_layer_matrices(
    network: WindowNetwork, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Return a 2D view of each layer, keyed by layer name."""
    return {
        name: layer.reshape(-1, layer.shape[-1])
        for name, layer in network.layers(weights)._asdict().items()
    }


def _train_partition(
    shared: Broadcast, rate: float, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Train on one partition and yield its byte-pair counts and weight updates.

    Each updated row holds its delta times the partition's token count, followed by that count for averaging.
    """
    model = shared.value
    rng = np.random.default_rng(seed)
    network = model.network
    weights = model.weights.copy()
    optimizer = RmsProp(network.layers(weights), rate)
    n_tokens = 0
    pair_counts = np.zeros(_NUM_BYTE_VALUES**2)
    for tokens in _tokenize_batches(batches):
        symbols = model.symbols(tokens)
        for contexts, targets in model.examples(
            tokens, symbols, rng.permutation(len(tokens))
        ):
            optimizer.step(network.sparse_gradient(weights, contexts, targets))
        pair_counts += np.bincount(
            _byte_pairs(tokens, symbols)[1], minlength=_NUM_BYTE_VALUES**2
        )
        n_tokens += len(tokens)
    if n_tokens:
        yield from _pack_slices(
            _PAIR_COUNTS_LAYER,
            np.arange(_NUM_BYTE_VALUES),
            pair_counts.reshape(_NUM_BYTE_VALUES, _NUM_BYTE_VALUES),
        )
        weights -= model.weights
        weights *= n_tokens
        for layer, deltas in _get_layer_matrices(network, weights).items():
            rows = np.flatnonzero(deltas.any(axis=1))
            yield from _pack_slices(
                layer,
                rows,
                np.pad(
                    deltas.take(rows, axis=0),
                    ((0, 0), (0, 1)),
                    constant_values=n_tokens,
                ),
            )


def _layer_dtype(layer: str) -> type:
    return np.float64 if layer == _PAIR_COUNTS_LAYER else np.float32


def _pack_slices(layer: str, rows: np.ndarray, values: np.ndarray) -> Iterator[Columns]:
    """Serialize a layer's ``rows`` and their values, one record per slice. ``rows`` must be sorted ascending."""
    slice_ids, slice_starts = np.unique(rows // _SLICE_ROWS, return_index=True)
    if len(slice_ids):
        spans = list(pairwise([*slice_starts.tolist(), len(rows)]))
        arrays = (rows % _SLICE_ROWS).astype(np.uint16), values.astype(
            _layer_dtype(layer), copy=False
        )
        packed = (
            [array[start:stop].tobytes() for start, stop in spans] for array in arrays
        )
        yield [layer] * len(slice_ids), slice_ids, *packed


def _unpack_slice(
    layer: str, rows: bytes, values: bytes
) -> tuple[np.ndarray, np.ndarray]:
    row_offsets = np.frombuffer(rows, np.uint16).astype(np.int64)
    return row_offsets, np.frombuffer(values, _layer_dtype(layer)).reshape(
        len(row_offsets), -1
    )


def _sum_slices(slices_df: DataFrame) -> DataFrame:
    """Sum slices across tasks by repartitioning on layer and slice, then aggregating incrementally."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = {}
        for batch in batches:
            for fields in zip(*batch.columns, strict=True):
                layer, slice_id, *packed = (field.as_py() for field in fields)
                row_offsets, values = _unpack_slice(layer, *packed)
                if (layer, slice_id) not in totals:
                    totals[layer, slice_id] = np.zeros((_SLICE_ROWS, values.shape[1]))
                totals[layer, slice_id][row_offsets] += values
        for (layer, slice_id), values in totals.items():
            row_offsets = np.flatnonzero(values.any(axis=1))
            yield from _pack_slices(
                layer, slice_id * _SLICE_ROWS + row_offsets, values[row_offsets]
            )

    return map_batches(
        slices_df.repartition("layer", "slice"), sum_partition, _SLICE_SCHEMA
    )


def _apply_updates(model: MaskedModel, totals_df: DataFrame) -> None:
    """Add a stage's pair counts and averaged weight deltas to the model, in place."""
    matrices = _get_layer_matrices(model.network, model.weights)
    for layer, slice_id, *packed in totals_df.toLocalIterator(prefetchPartitions=True):
        row_offsets, values = _unpack_slice(layer, *packed)
        rows = slice_id * _SLICE_ROWS + row_offsets
        if layer == _PAIR_COUNTS_LAYER:
            model.pair_counts[rows] += values
        else:
            matrices[layer][rows] += values[:, :-1] / values[:, -1:]
