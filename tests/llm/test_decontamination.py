import random
import re

import pytest

from pulselake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    physical_plan,
    random_text,
    with_extra_columns,
)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, benchmark_items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    ngram_index = {}
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in benchmark_items
    ):
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + 13]), set()).add(
                item_id
            )
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                matched_positions |= set(range(start, start + ngram_size))
                matched_ids |= item_ids
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def make_benchmark_df(spark, benchmark_items):
    return spark.createDataFrame(benchmark_items, "item_id long, text string")


@pytest.mark.parametrize("part_bytes", [10**6, 700])
def test_contamination_matches_brute_force_search(spark, part_bytes):
    rng = random.Random(3)
    long_text = random_text(rng, 40)
    benchmark_items = [
        (10, long_text),
        (9, long_text[:150] + " tail"),
        (9, "Short, ITEM"),
        (None, "no id"),
        (2, None),
        (3, "?!"),
        (4, "Élan"),
    ]
    benchmark_items += [
        (100 + n, " ".join(rng.choices("ab", k=rng.randint(9, 20)))) for n in range(30)
    ]
    texts = [
        None,
        "",
        "...",
        long_text.upper(),
        "short",
        "item",
        "short_item no-id",
        "élan ÉLAN",
        f"{random_text(rng, 90_000)} {long_text}",
    ]
    texts += [
        f"{random_text(rng, n)} {long_text[: 4 * n]} {random_text(rng, 9)}"
        for n in range(90)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 300))) for _ in range(60)]
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, benchmark_items),
            part_bytes=part_bytes,
        )
    )
    actual = [
        (row.n_words, row.hit_words, row["items"], row.contaminated) for row in rows
    ]
    assert actual == [
        brute_force_contamination(text, benchmark_items) for text in texts
    ]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs = make_documents_df(spark, ["leak" + " word" * 19, "leak" + " word" * 20])
    assert [
        row.doc_id
        for row in drop_contaminated(
            docs, make_benchmark_df(spark, [(1, "leak")])
        ).collect()
    ] == [1]


def test_handles_edge_case_inputs(spark):
    docs = with_extra_columns(
        make_documents_df(spark, ["leak", "fine", "fine", None], [None, 1, 1, 2]),
        "contaminated",
        "items",
    )
    benchmark_df = make_benchmark_df(spark, [(1, "leak")] * 2)
    assert drop_contaminated(docs, benchmark_df).collect() == docs.collect()[1:]
    assert drop_contaminated(docs, benchmark_df.limit(0)).collect() == docs.collect()
    assert [
        row["items"] for row in find_contamination(docs, benchmark_df).collect()
    ] == [["1"], [], [], []]
    assert find_contamination(docs.limit(0), benchmark_df).count() == 0


def test_drop_contaminated_evaluates_udf_once_without_shuffle(spark):
    plan = physical_plan(
        drop_contaminated(
            spark.range(9).selectExpr("string(id) AS text"),
            make_benchmark_df(spark, [(1, "7")]),
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
