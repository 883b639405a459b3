"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and applies one operator to a whole table.

Jobs output digests instead of texts, spans and ids, so that two runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.llm import sharding
from pulselake.llm.byte_bpe import ByteBpe, encode_and_decode
from pulselake.llm.columns import utf8_bytes
from pulselake.llm.decontamination import find_contamination
from pulselake.llm.embedding_dedup import find_embedding_duplicates
from pulselake.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from pulselake.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from pulselake.llm.repeated_passages import remove_repeated_passages
from pulselake.llm.secret_scan import PATTERNS, RANDOM_KIND, scan_secrets
from pulselake.llm.simhash import find_near_duplicate_groups
from pulselake.llm.toxicity import attach_labels, fit_toxicity, score_toxicity
from pulselake.sources.workspace import materialize

NUM_SHARDS = 24

# Predicates for the documents held out of classifier training for evaluation.
LANGUAGE_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"
TOXICITY_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 <=> 1"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_language_model(docs: DataFrame) -> LanguageFilters:
    """Fit language filters on the documents that aren't held out."""
    return fit_language_filters(docs.filter(f"NOT ({LANGUAGE_HELD_OUT})"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of known-pattern matches, and all spans."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = {
        f"n_{kind}": f"CAST(size(filter(secrets, span -> span.kind = '{kind}')) AS LONG)"
        for kind in PATTERNS
    }
    pattern_spans = serialize_spans(
        f"filter(secrets, span -> span.kind != '{RANDOM_KIND}')"
    )
    report_cols = aliased_columns(
        **counts,
        base_sha256=f"sha2({pattern_spans}, 256)",
        spans=serialize_spans("secrets"),
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *report_cols
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with a digest of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    report_cols = aliased_columns(
        n_hit="CAST(size(hit_words) AS LONG)",
        n_items="CAST(size(items) AS LONG)",
        items_sha256="sha2(array_join(items, ','), 256)",
    )
    return contamination_df.select("doc_id", "n_words", *report_cols, "contaminated")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repeated bytes and spans removed from each document, with a digest of the remaining bytes."""
    report_cols = aliased_columns(
        n_bytes=f"CAST(length({utf8_bytes('text')}) AS LONG)",
        n_removed="aggregate(removed, 0L, (total, span) -> total + span.end - span.start)",
        n_spans="CAST(size(removed) AS LONG)",
        kept_sha256="sha2(remaining, 256)",
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", *report_cols
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_pseudo_likelihood(docs, fit_masked_model(docs))
    return scored_df.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    digest_cols = aliased_columns(
        ids_sha256="sha2(packed_ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), ByteBpe()
    ).select("doc_id", "n_tokens", *digest_cols)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(docs, fit_language_model(docs))
    return predictions_df.select(
        "doc_id", *aliased_columns(held_out=LANGUAGE_HELD_OUT), "lang_pred", "score"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one is added. Sharding is by key, not by text."""
    tree = sharding.ShardTree.regular(NUM_SHARDS)
    metadata_cols = aliased_columns(
        size=f"length({utf8_bytes('text')}) + 8L",
        text_crc32=f"crc32({utf8_bytes('text')})",
    )
    entries_df = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", *metadata_cols),
        "shard-entries",
    )
    assigned_df = sharding.assign_shards(
        with_columns(entries_df, law="'key'"), tree, tie_breakers=["text_crc32", "size"]
    )
    return with_columns(assigned_df, grown_shard=tree.grown().shard_of("doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT ({TOXICITY_HELD_OUT})")
        .select("doc_id", "toxic")
    )
    scored_df = score_toxicity(docs, fit_toxicity(attach_labels(docs, labels_df)))
    return scored_df.select(
        "doc_id",
        *aliased_columns(held_out=TOXICITY_HELD_OUT),
        "score",
        "predicted",
        "n_clauses",
    )
