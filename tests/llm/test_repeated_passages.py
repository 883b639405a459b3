import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm.repeated_passages import (
    group_equal_suffixes,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    many_small_tasks,
    random_text,
    with_extra_columns,
)


def brute_force_removal(texts, window):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"x" * window
        yield [run.span() for run in re.finditer(b"x+", removal_mask)], bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def run_removal(docs_df, **options):
    return [
        (list(map(tuple, row.removed)), row.remaining)
        for row in collect_sorted_by_id(remove_repeated_passages(docs_df, **options))
    ]


@settings(deadline=None, database=None)
@given(st.text("ab\0é", max_size=120), st.integers(1, 20))
def test_suffix_grouping_returns_repeated_windows_in_sorted_order(text, depth):
    data = text.encode() * 2
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    offsets, group_starts = group_equal_suffixes(data, np.arange(len(windows)), depth)
    repeated = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[offset] for offset in offsets] == repeated
    assert [windows[offset] for offset in offsets[group_starts]] == sorted(
        set(repeated)
    )


def test_handles_threshold_lengths_and_repeats_within_a_document(spark):
    rng = random.Random(7)
    short, exact, long, unique = (
        random_text(rng, 200, "north").replace("ø", "o")[:size]
        for size in (199, 200, 700, 300)
    )
    texts = [
        None,
        "",
        "tiny",
        f"1{short}2",
        f"3{short}4",
        f"ä{exact}ö",
        f"Ĥ{exact}ü",
        unique,
        unique[:150],
        unique[150:],
    ]
    texts += [
        f"{long} {random_text(rng, 50)} {long}",
        "x" * 200,
        "y" * 201,
        "abc" * 68,
        "z" * 100_000,
        "pq" * 100 + "p",
    ]
    texts += [f"{random_text(rng, 90_000, 'east')}{long[:333]}"]
    assert run_removal(make_documents_df(spark, texts)) == list(
        brute_force_removal(texts, 200)
    )


def test_matches_brute_force_with_skewed_anchors(spark):
    rng = random.Random(8)
    passage = random_text(rng, 50)
    short_passage = random_text(rng, 40)[:170]
    affixes = [random_text(rng, 12, "south") for _ in range(40)]
    texts = [
        rng.choice(affixes) + rng.choice([passage, short_passage]) + rng.choice(affixes)
        for _ in range(90)
    ]
    with many_small_tasks(spark):
        assert run_removal(make_documents_df(spark, texts), bucket_runs=8) == list(
            brute_force_removal(texts, 200)
        )


@pytest.mark.parametrize("window", [3, 13])
def test_matches_brute_force_with_custom_window_sizes(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(
            rng.choices(
                "abcdefghijklmnopq"[: 2 if window > 8 else 17], k=rng.randrange(90)
            )
        )
        for _ in range(40)
    ]
    assert run_removal(make_documents_df(spark, texts), window=window) == list(
        brute_force_removal(texts, window)
    )


def test_handles_edge_case_inputs(spark):
    rng = random.Random(9)
    duplicate, unique_a, unique_b = (random_text(rng, 60) for _ in range(3))
    docs_df = with_extra_columns(
        make_documents_df(
            spark, [duplicate, duplicate, unique_a, unique_b], [1, 1, None, None]
        ),
        "removed",
        "data",
        "whole",
    )
    rows = remove_repeated_passages(docs_df).collect()
    assert sorted((row.remaining.decode(), row.data) for row in rows) == sorted(
        (text, "mine") for text in ["", "", unique_a, unique_b]
    )
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0
