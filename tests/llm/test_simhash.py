import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pulselake.llm.simhash import (
    add_fingerprints,
    drop_near_duplicates,
    build_fingerprint_links,
    find_near_duplicate_groups,
)
from pulselake.sources.workspace import scratch_tables
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    reference_connected_components,
    random_text,
    with_extra_columns,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(len(fingerprints), edges)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0btwo",
        "a b c d",
        "É x y\x1cz",
        "a " * 50,
        random_text(random.Random(5), 150_000),
    ]
    texts.append("far" + " " * 1_200_000 + "apart")
    assert [
        row.fingerprint % 2**64
        for row in collect_sorted_by_id(
            add_fingerprints(make_documents_df(spark, texts))
        )
    ] == list(map(fingerprint, texts))


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 512), (2, 512), (2, 20), (5, 512)]
)
def test_links_produce_same_components_as_brute_force(spark, distance, bucket_rows):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(300)
    }
    fingerprints = sorted(
        fingerprints | {centres[2] ^ rng.getrandbits(14) << 50 for _ in range(100)}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    with scratch_tables(spark) as store:
        links = build_fingerprint_links(
            spark.createDataFrame(pa.table({"node": signed})),
            distance,
            bucket_rows,
            store,
        ).collect()
    components = reference_connected_components(
        len(fingerprints),
        [(signed.index(node), signed.index(parent)) for node, parent in links],
    )
    assert components == brute_force_groups(fingerprints, distance)


def test_preserves_links_between_hot_and_rare_segments(spark):
    rng = random.Random(7)
    hot_fingerprints = [rng.getrandbits(31) << 32 for _ in range(40)]
    # Each variant differs from a hot-segment fingerprint by one bit in each half, so only a wildcard can link the pair.
    fingerprints = [
        *hot_fingerprints,
        *(
            base ^ 1 << bit ^ 1 << 32 + bit
            for bit, base in enumerate(hot_fingerprints[:31])
        ),
    ]
    with scratch_tables(spark) as store:
        links = build_fingerprint_links(
            spark.createDataFrame(pa.table({"node": fingerprints})), 2, 10, store
        ).collect()
    assert {frozenset(link) for link in links} == set(
        map(frozenset, zip(hot_fingerprints, fingerprints[40:]))
    )


def test_groups_exact_and_near_duplicates(spark):
    rng = random.Random(6)
    originals = [random_text(rng, 600) for _ in range(8)]
    texts = [
        None,
        "",
        *originals,
        *[originals[0]] * 40,
        *(f"{rng.choice(originals)} {random_text(rng, 4)}" for _ in range(60)),
    ]
    expected = brute_force_groups(list(map(fingerprint, texts)), 2)
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    )
    assert [(row.component_id, row.kept) for row in rows] == [
        (min_id, min_id == doc_id) for doc_id, min_id in enumerate(expected)
    ]
    assert 9 < len(set(expected)) < len(set(map(fingerprint, texts)))


def test_keeps_one_row_per_group_for_edge_case_inputs(spark):
    texts = ["a b c", "a b c", "a b c", "d e f", "D E F", "g h i", "j k l"]
    ids = [None, 5, 5, None, None, 5, 6]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts, ids), "kept", "fingerprint", "text_hash"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.text.lower(), row.doc_id, row.kept) for row in deduplicated_df.collect()
    ) == [
        ("a b c", 5, "mine"),
        ("d e f", None, "mine"),
        ("g h i", 5, "mine"),
        ("j k l", 6, "mine"),
    ]
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0
