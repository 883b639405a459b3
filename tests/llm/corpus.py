"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from pulselake.session import default_settings

SYLLABLES = {
    "north": ["sk", "ø", "vind", "hav", "fj", "ell", "ru", "gr"],
    "south": ["ma", "ñi", "lo", "que", "ta", "bo", "cí", "za"],
    "east": ["зи", "ма", "ве", "тер", "ко", "ло", "ны", "шу"],
}


def random_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    doc_ids: Iterable[int | None] | None = None,
) -> DataFrame:
    doc_ids = range(len(texts)) if doc_ids is None else doc_ids
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        )
    )


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add ``column_names`` and some columns whose names operators use internally, all set to the literal 'mine'."""
    default_names = [
        "_fields_0",
        "_found_0",
        "_identity_0",
        "at",
        "count",
        "node",
        "odd name.x",
    ]
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*column_names, *default_names])
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the root of each node's connected component, using a simple union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


@contextmanager
def many_small_tasks(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by disabling partition coalescing and auto-broadcast joins and shrinking Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
