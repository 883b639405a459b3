"""Tests for the built-in corpus jobs on the sample tables, and for the corpus pipeline."""

import hashlib
import random
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pulselake.llm import expected_sql, queries
from pulselake.llm.byte_bpe import ByteBpe
from pulselake.sources.workspace import materialize, shared_folder
from tests.llm import test_repeated_passages, test_secret_scan, test_simhash
from tests.llm.corpus import collect_sorted_by_id, random_text, with_extra_columns

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.benchmark_overlap, expected_sql.BENCHMARK_OVERLAP_SQL),
        (queries.near_duplicate_embeddings, expected_sql.NEAR_DUPLICATE_EMBEDDINGS_SQL),
    ],
    ids=["benchmark", "embeddings"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert sorted(map(tuple, job(spark, sample_dir).collect())) == sorted(
            connection.sql(statement).fetchall()
        )


def test_secret_findings(spark, sample_dir, docs):
    for row, text in zip(
        collect_sorted_by_id(queries.secret_findings(spark, sample_dir)),
        docs["text"],
        strict=True,
    ):
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in test_secret_scan.find_known_secret_formats(text)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()) and set(
            spans
        ) <= set(row.spans.split(","))
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and bool(
            row.spans
        ) == bool(spans)


def test_near_duplicate_documents(spark, sample_dir, docs):
    fingerprints = list(map(test_simhash.fingerprint, docs["text"]))
    expected = [
        (f"{fingerprint:016x}", docs["doc_id"][root_index])
        for fingerprint, root_index in zip(
            fingerprints, test_simhash.brute_force_groups(fingerprints, 2)
        )
    ]
    assert [
        (row.fingerprint, row.component_id)
        for row in collect_sorted_by_id(
            queries.near_duplicate_documents(spark, sample_dir)
        )
    ] == expected


def test_repeated_passage_removal(spark, sample_dir, docs):
    rows = collect_sorted_by_id(queries.repeated_passage_removal(spark, sample_dir))
    expected = [
        (len(spans), len(retained_bytes), sha256(retained_bytes))
        for spans, retained_bytes in test_repeated_passages.brute_force_removal(
            docs["text"], 200
        )
    ]
    assert [
        (row.n_spans, row.n_bytes - row.n_removed, row.kept_sha256) for row in rows
    ] == expected


def test_fluency_scores(spark, sample_dir, docs):
    rows = collect_sorted_by_id(queries.fluency_scores(spark, sample_dir))
    assert [row.doc_id for row in rows] == docs["doc_id"]
    assert all(
        row.log_likelihood < 0 and 1 < row.pseudo_perplexity < np.inf for row in rows
    )


def test_token_round_trip(spark, sample_dir, docs):
    rows = collect_sorted_by_id(queries.token_round_trip(spark, sample_dir))
    assert [row.decoded_sha256 for row in rows] == [
        sha256(text.encode()) for text in docs["text"]
    ]


def test_language_accuracy_on_holdout_set(spark, sample_dir, docs):
    rows = collect_sorted_by_id(queries.document_languages(spark, sample_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs["doc_id"]
    ]
    assert (
        np.mean(
            [
                row.lang_pred == language
                for row, language in zip(rows, docs["lang"])
                if row.held_out
            ]
        )
        > 0.97
    )


def test_toxicity_recall_and_false_positive_rate_on_holdout_set(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    ground_truth = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    toxic_doc_predictions, nontoxic_doc_predictions = (
        [
            row.predicted
            for row in rows
            if row.held_out and ground_truth.get(row.doc_id) == label
        ]
        for label in (1, 0)
    )
    assert (
        np.mean(toxic_doc_predictions) > 0.75
        and np.mean(nontoxic_doc_predictions) < 0.03
    )


def test_shard_manifest(spark, sample_dir, docs):
    rows = collect_sorted_by_id(queries.shard_manifest(spark, sample_dir))
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 8, zlib.crc32(text)) for text in map(str.encode, docs["text"])
    ]
    assert {row.shard for row in rows} == set(range(24)) and all(
        row.grown_shard in (row.shard, 24) for row in rows
    )


@pytest.fixture
def planted_dir(spark, tmp_path):
    rng = random.Random(24)
    clean_texts = [random_text(rng, 200) for _ in range(30)]
    benchmark_text = random_text(rng, 30)
    # The password is a dummy value for testing.
    texts = [
        *clean_texts,
        None,
        "123 456",
        clean_texts[0],
        clean_texts[1].replace("a", "A"),
        f"{random_text(rng, 50)} {benchmark_text}",
        "hav password=made-up-42 vind",
    ]
    rows = [
        (doc_id, text, "north", "web", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    spark.createDataFrame(rows + rows[:1], DOCUMENTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_cleans_documents_and_preserves_schema(spark, planted_dir):
    docs = with_extra_columns(
        queries.read_table(spark, planted_dir, "documents"),
        "score",
        "kept",
        "contaminated",
        "secrets",
    )
    expected_dtypes = docs.dtypes
    trailing_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted_dir), name)
        doc_ids = [row.doc_id for row in collect_sorted_by_id(docs)]
        assert docs.dtypes == expected_dtypes and set(range(30)) <= set(doc_ids)
        trailing_ids_by_stage.append(doc_ids[30:])
    assert trailing_ids_by_stage == [[29, 32, 33, 34, 35], [34, 35], [35], [35]]
    assert tuple(docs.filter("doc_id = 35")["text", "n_chars"].first()) == (
        "hav [REDACTED] vind",
        19,
    )


def test_pipeline_outputs_tokens_and_persists_only_one_table(spark, planted_dir):
    existing_paths = set(Path(shared_folder(spark)).iterdir())
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, planted_dir))
    assert [row.doc_id for row in rows] == [*range(30), 35]
    assert (
        ByteBpe().decode(np.frombuffer(rows[-1].packed_ids, "<u4"))
        == b"hav [REDACTED] vind"
    )
    assert len(set(Path(shared_folder(spark)).iterdir()) - existing_paths) == 1


def test_each_stage_handles_empty_input(spark, planted_dir):
    assert [
        stage(spark, spark.createDataFrame([], DOCUMENTS), planted_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
