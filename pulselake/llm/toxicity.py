"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon tags the words, and ``clause_grammar`` assigns each clause a weight. The grammar's function words are
fixed. Abusive vocabulary varies by corpus, so it is learned from labelled documents: Spark counts words and
stems by label and keeps those that are significantly overrepresented in toxic texts. Logistic regression then
converts a text's clause weights into a score.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.sql import aliased_columns, quoted, with_columns
from pulselake.llm import clause_grammar as grammar
from pulselake.llm.arrays import GOLDEN_GAMMA, HashIndex, mix64, iter_partial_counts
from pulselake.llm.batches import (
    Columns,
    iter_chunk_slices,
    map_batches,
    to_numpy_columns,
    apply_text_udf,
)
from pulselake.llm.columns import with_struct_fields
from pulselake.llm.sampling import sample_by_label
from pulselake.llm.words import Words
from pulselake.sources.workspace import Store, scratch_tables

SAMPLE_ROWS = 20_000
THRESHOLD = 0.7

# Built-in vocabulary for each tag, in English, German, French and Spanish. The tokenizer splits on
# apostrophes, so "t" represents "n't" and "ll" represents "'ll".
BUILT_IN_WORDS = {
    grammar.INSULT: "asshole bastard bitch dumb idiot idiots imbecile jerk moron morons stupid "
    "arschloch dummkopf trottel vollidiot abruti connard crétin imbécile salaud estúpido gilipollas idiota imbécil",
    grammar.VIOLENCE: "destroy hurt kill murder punch shoot stab strangle "
    "erschießen töten umbringen verprügeln égorger frapper tuer golpear matar matarte",
    grammar.INTENT: "deserve going gonna ll shall should wanna want will werde werden allons vais vamos voy",
    grammar.TARGET: "you your yourself yourselves dich dir du euch te toi tu vous eres tú usted",
    grammar.NEGATOR: "cannot never no nobody nor not t kein keine nicht niemals jamais pas jamás nunca",
    grammar.REPORT: "called claimed claims quoted reported said says shouted told wrote "
    "nannte sagt sagte schrieb disait dit écrit dice dijo escribió",
    grammar.FILLER: "a an are be ever is re really s so such the think to very "
    "bist ein eine ist sehr es est très un une muy tan una",
    grammar.COMMA: ",",
    grammar.QUOTE: '"',
}

_CLAUSE_TERMINATORS = b".!?;\n"
_PUNCTUATION = _CLAUSE_TERMINATORS + b',"'
_QUOTES = re.compile("[«»“”„]")
# No-break space, inverted exclamation and question marks, and the General Punctuation block.
_UNICODE_SEPARATORS = re.compile(r"[\u00a0¡¿\u2000-\u206f]")
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum ratio of toxic to non-toxic frequency for a word or stem to be added to the lexicon.
_MIN_ENRICHMENT = 12
_SHINGLE_WORDS = 5
# Logistic regression features and their prior coefficients: intercept, total clause weight and weight per word.
_FEATURES = (
    "1D",
    "ln(1 + attack_weight)",
    "ln(1 + 100 * attack_weight / (n_words + 50))",
)
_DEFAULT_COEFFICIENTS = (-3.0, 2.0, 2.0)


class Lexicon:
    """Word tagger. ``hashes`` and ``strengths`` define the learned insults; built-in function words take precedence."""

    def __init__(self, hashes: np.ndarray, strengths: np.ndarray) -> None:
        built_in_words = Words(
            [word_list.encode() for word_list in BUILT_IN_WORDS.values()], _PUNCTUATION
        )
        self._built_in = HashIndex(built_in_words.hashes)
        self._tags = np.repeat(list(BUILT_IN_WORDS), built_in_words.counts)
        self._learned = HashIndex(hashes)
        self._strengths = strengths

    def tag(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the tag and attack strength of each word."""
        strengths = np.zeros(len(words))
        for positions, hashes in _iter_word_forms(words.hashes, words.heads):
            found, entry_indices = self._learned.find(hashes)
            np.maximum.at(strengths, positions[found], self._strengths[entry_indices])
        tags = np.where(strengths > 0, grammar.INSULT, grammar.WORD)
        found, entry_indices = self._built_in.find(words.hashes)
        tags[found] = self._tags[entry_indices]
        strengths[found] = np.isin(tags[found], (grammar.INSULT, grammar.VIOLENCE))
        return tags, strengths


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    curve: tuple[float, ...] = _DEFAULT_COEFFICIENTS


def attach_labels(
    docs_df: DataFrame,
    labels_df: DataFrame,
    key_col: str = "doc_id",
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Join documents to a separate label table for ``fit_toxicity``, sampling about ``sample_rows`` per label.

    Sampling the keys before the join bounds the broadcast size, and the text is never shuffled.
    """
    valid_labels_df = labels_df.selectExpr(
        f"{quoted(key_col)} AS id", f"CAST({quoted(label_col)} AS INT) AS label"
    ).filter("label IN (0, 1)")
    with_counts_df = valid_labels_df.join(
        valid_labels_df.groupBy("label").count().hint("broadcast"), "label"
    )
    sample_df = (
        with_counts_df.filter(f"pmod(xxhash64(id), count) < {sample_rows}")
        .select("id", "label")
        .distinct()
    )
    return docs_df.drop(label_col).join(
        sample_df.toDF(key_col, label_col).hint("broadcast"), key_col
    )


def fit_toxicity(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Fit a model on about ``sample_rows`` distinct texts per label, ignoring rows not labelled 0 or 1.

    If either label has no examples, the model falls back to the built-in vocabulary and default coefficients.
    """
    examples_df = labelled_df.selectExpr(
        f"CAST({quoted(label_col)} AS INT) AS label", f"{quoted(text_col)} AS text"
    )
    labels, sample_df = sample_by_label(
        examples_df.filter("label IN (0, 1)"), sample_rows, 2
    )
    if len(labels) < 2:
        return ToxicityModel(Lexicon(np.empty(0, np.uint64), np.empty(0)))
    with scratch_tables(labelled_df.sparkSession) as store:
        sample_df = store(
            _deduplicate_by_minhash(
                sample_df.selectExpr(f"label = {labels.index('1')} AS toxic", "text")
            )
        )
        lexicon = _learn_lexicon(sample_df, store)
        training_data = with_struct_fields(
            sample_df, _match_clauses(lexicon, "text")
        ).selectExpr("CAST(toxic AS DOUBLE)", *_FEATURES)
        training_data = np.array(training_data.collect())
    return ToxicityModel(
        lexicon, _fit_logistic_regression(training_data[:, 1:], training_data[:, 0])
    )


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``n_words``, ``n_clauses`` (matched), ``attack_weight``, ``worst_clause``, ``score`` and ``predicted``.

    ``score`` ranges from 0 to 1, and ``predicted`` is 1 when ``score >= threshold``. ``worst_clause`` is the
    highest-weighted clause (the first on ties), lowercased. Texts with no match, including null or empty texts,
    get a null ``worst_clause`` and the model's minimum score.
    """
    logit_expr = " + ".join(
        f"{coefficient!r}D * {feature}"
        for coefficient, feature in zip(model.curve, _FEATURES, strict=True)
    )
    scored_df = with_columns(
        with_struct_fields(docs_df, _match_clauses(model.lexicon, text_col)),
        score=f"1 / (1 + exp(-({logit_expr})))",
    )
    return with_columns(scored_df, predicted=f"CAST(score >= {threshold}D AS INT)")


def _tokenize(texts: list[bytes]) -> Words:
    """Split texts into words and clause punctuation after lowercasing and normalizing Unicode punctuation."""

    def normalize(text: bytes) -> bytes:
        return _UNICODE_SEPARATORS.sub(
            " ", _QUOTES.sub('"', text.decode(errors="replace").lower())
        ).encode()

    return Words(
        [text if text.isascii() else normalize(text) for text in texts], _PUNCTUATION
    )


def _iter_word_forms(
    hashes: np.ndarray, prefixes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions, hashes) for the full words, then for their stems of each length."""
    positions = np.arange(len(hashes))
    yield positions, hashes
    for stem_length in _STEM_LENGTHS:
        positions = positions[prefixes[positions] >= 256 ** (stem_length - 1)]
        yield positions, mix64(
            (prefixes[positions] & np.uint64(256**stem_length - 1)) + GOLDEN_GAMMA
        )


def _match_clauses(lexicon: Lexicon, text_col: str) -> Column:
    transducer = grammar.ClauseTransducer(grammar.CASCADE.values())

    def match_batch(texts: list[bytes]) -> Columns:
        words = _tokenize(texts)
        (tags, strengths), text_indices = lexicon.tag(words), words.owners()
        clause_ends = (
            np.flatnonzero(
                np.isin(words.heads, np.array(list(_CLAUSE_TERMINATORS), np.uint64))
            )
            + 1
        )
        clause_bounds = np.sort(np.concatenate([words.bounds, clause_ends]))
        match_counts = [0] * len(texts)
        total_weights = [0.0] * len(texts)
        max_weights = [0.0] * len(texts)
        worst_clauses = [None] * len(texts)
        # Skip clauses with no attack word, since the transducer never accepts them.
        for clause_idx in np.unique(
            np.searchsorted(clause_bounds, np.flatnonzero(strengths), "right")
        ):
            start = clause_bounds[clause_idx - 1]
            stop = clause_bounds[clause_idx]
            weight = transducer.weigh(
                tags[start:stop].tolist(), strengths[start:stop].tolist()
            )
            text_idx = text_indices[start]
            match_counts[text_idx] += 1
            total_weights[text_idx] += weight
            if weight > max_weights[text_idx]:
                max_weights[text_idx], worst_clauses[text_idx] = (
                    weight,
                    words.data[words.starts[start] : words.ends[stop - 1]].strip(),
                )
        return words.counts, match_counts, total_weights, worst_clauses

    return apply_text_udf(
        match_batch,
        text_col,
        "n_words long, n_clauses long, attack_weight double, worst_clause string",
    )


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Deduplicate texts within each label that share a minimum or maximum shingle hash.

    Otherwise, every rare word in a heavily duplicated toxic text would appear abusive.
    """

    def compute_min_max_hashes(texts: list[bytes]) -> Columns:
        words = Words(texts)
        shingle_hashes = words.hashes
        for offset in range(1, _SHINGLE_WORDS):
            shingle_hashes = mix64(shingle_hashes[:-1]) + words.hashes[offset:]
        spans = zip(words.bounds, words.counts, strict=False)
        hashes_by_text = [
            shingle_hashes[start : start + max(count - _SHINGLE_WORDS + 1, 0)].view(
                np.int64
            )
            for start, count in spans
        ]
        return [
            [agg_fn(hashes) if len(hashes) else None for hashes in hashes_by_text]
            for agg_fn in (np.min, np.max)
        ]

    sample_df = with_struct_fields(
        sample_df,
        apply_text_udf(compute_min_max_hashes, "text", "least long, greatest long"),
    )
    for hash_col in ("least", "greatest"):
        rank_expr = f"row_number() OVER (PARTITION BY toxic, nvl({hash_col}, xxhash64(text)) ORDER BY xxhash64(text))"
        sample_df = with_columns(sample_df, rank=rank_expr).filter("rank = 1")
    return sample_df.select("toxic", "text")


def _count_word_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count word forms over each text's distinct words. The lowest bit of each key encodes the label."""

    def iter_keys() -> Iterator[np.ndarray]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            words = _tokenize(chunk["text"].to_pylist())
            text_indices = words.owners()
            unique_indices = np.unique(
                words.hashes + text_indices.view(np.uint64), return_index=True
            )[1]
            labels = to_numpy_columns(chunk, "toxic")[0].astype(np.uint64)[
                text_indices[unique_indices]
            ]
            for positions, hashes in _iter_word_forms(
                words.hashes[unique_indices], words.heads[unique_indices]
            ):
                yield hashes >> 1 << 1 | labels[positions]

    return iter_partial_counts(iter_keys())


def _learn_lexicon(sample_df: DataFrame, store: Store) -> Lexicon:
    """Select word forms enriched in toxic texts whose likelihood ratio reaches the number of forms tested."""
    form_counts = map_batches(sample_df, _count_word_forms, "key long, n long").groupBy(
        *aliased_columns(form="key & ~1L")
    )
    form_counts = store(
        form_counts.agg(
            *aliased_columns(toxic="sum(n * (key & 1))", clean="sum(n * (~key & 1))")
        )
    )
    toxic_total, clean_total, num_tested = form_counts.selectExpr(
        "sum(toxic)", "sum(clean)", "count_if(toxic + clean >= 3)"
    ).first()
    if not (toxic_total and clean_total):
        return Lexicon(np.empty(0, np.uint64), np.empty(0))
    base_rate = f"{toxic_total / (toxic_total + clean_total)!r}D"
    log_likelihood_ratio = f"toxic * ln(toxic / (toxic + clean) / {base_rate}) + nvl(clean * ln(clean / (toxic + clean) / (1 - {base_rate})), 0)"
    is_enriched = (
        f"toxic / {base_rate} >= {_MIN_ENRICHMENT} * clean / (1 - {base_rate})"
    )
    selected_df = form_counts.filter(
        f"{is_enriched} AND {log_likelihood_ratio} >= {math.log(max(num_tested, 20))!r}D"
    )
    entries = selected_df.select(
        "form", F.expr("toxic / (toxic + clean + 1)")
    ).collect()
    form_hashes = np.array([form_hash for form_hash, _ in entries], np.int64).view(
        np.uint64
    )
    # The label overwrote the lowest bit of each hash, so index both possible values.
    return Lexicon(
        np.r_[form_hashes, form_hashes + 1],
        np.tile([strength for _, strength in entries], 2),
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with a unit-variance normal prior centred on the default coefficients.

    Each step maximises Böhning's quadratic bound, so the iteration converges steadily to the unique optimum.
    Coefficients other than the intercept are clipped at zero so that more abuse never lowers a score.
    """
    coefficients = prior = np.array(_DEFAULT_COEFFICIENTS)
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    while True:
        step = inv_hessian_bound @ (
            features.T @ (labels - (1 + np.tanh(features @ coefficients / 2)) / 2)
            - (coefficients - prior)
        )
        coefficients = coefficients + step
        if np.abs(step).max() < 1e-5:
            return float(coefficients[0]), *np.maximum(coefficients[1:], 0).tolist()
