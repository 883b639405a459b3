"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination, redaction, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Each stage's output
is materialized to shared storage, so losing an executor does not force earlier stages to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.llm.byte_bpe import ByteBpe, encode_and_decode
from pulselake.llm.columns import unique_column_name
from pulselake.llm.decontamination import drop_contaminated
from pulselake.llm.language_id import drop_unidentified
from pulselake.llm.queries import fit_language_model, read_table
from pulselake.llm.secret_scan import redact_secrets
from pulselake.llm.simhash import drop_near_duplicates
from pulselake.sources.workspace import (
    materialize,
    new_folder,
    temporary_results,
    write_table,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` where the text changed. No rows are dropped."""
    original_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(with_columns(docs, **{original_col: "text"}))
    return with_columns(
        redacted_df, n_chars=f"IF(text <=> {original_col}, n_chars, length(text))"
    ).drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs, with SHA-256 digests of the IDs and the decoded bytes."""
    digest_cols = aliased_columns(
        ids_sha256="sha2(packed_ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return encode_and_decode(docs, ByteBpe()).select(
        "doc_id", "lang", "source", "n_tokens", "packed_ids", *digest_cols
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final output is retained in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    output_dir = new_folder(spark, "corpus-tokens")
    with temporary_results(spark):
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return write_table(final_stage(spark, docs, sf_dir), output_dir)
