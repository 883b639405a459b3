from itertools import product

import numpy as np
import pytest

from pulselake.llm.cap_filters import CapFilters, ProductCode
from pulselake.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.corpus import reference_connected_components, with_extra_columns


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * unit(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def test_list_decoding_matches_brute_force_cap_search():
    rng = np.random.default_rng(10)
    code = ProductCode(50, 3, 7, rng)
    vectors = unit(rng.normal(size=(200, 50)))
    directions = np.array([np.concatenate(words) for words in product(*code.words)])
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    assert code.rotate(vectors) @ code.rotate(vectors).T == pytest.approx(
        vectors @ vectors.T
    )
    assert np.array_equal(
        code.decode(vectors, 0.25),
        np.nonzero(code.rotate(vectors) @ directions.T >= 0.25),
    )


@pytest.mark.parametrize("share", [1e-2, 1e-5, 1e-9])
def test_recall_at_threshold_holds_across_cap_sizes(share):
    rng = np.random.default_rng(11)
    vectors = np.vstack([unit(rng.normal(size=(1000, 64))), np.eye(64)])
    filters = CapFilters(64, share, 0.95, 1e-5, seed=0)
    left_caps, right_caps = (
        set(zip(*filters.caps(side), strict=True))
        for side in (vectors, random_vectors_at_cosine(vectors, 0.95, rng))
    )
    assert len({row for row, _ in left_caps & right_caps}) >= 0.999 * len(vectors)
    num_caps = sum(
        np.prod([len(words) for words in code.words]) for code in filters.codes
    )
    assert len(left_caps) / len(vectors) == pytest.approx(share * num_caps, rel=0.1)


@pytest.mark.parametrize("block_rows", [256, 16])
def test_link_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(12)
    centres = unit(rng.normal(size=(60, 64)))
    duplicates = np.repeat(centres[:1], 50, axis=0)
    parts = [
        centres,
        random_vectors_at_cosine(centres, 0.95001, rng),
        random_vectors_at_cosine(centres, 0.94999, rng),
        centres[:9] * 7,
        duplicates,
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                *parts,
                random_vectors_at_cosine(duplicates, 0.999, rng),
                random_vectors_at_cosine(duplicates, 0.975, rng),
            ]
        )
    )
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    components = reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    rows = sorted(
        find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(vectors.tolist())),
            block_rows=block_rows,
        ).collect()
    )
    assert list(map(tuple, rows)) == [
        (n, adjacency[n].sum() - 1, min_id, min_id == n)
        for n, min_id in enumerate(components)
    ]


def test_handles_edge_case_inputs(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (None, [2.0, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [5.0]),
        (23, [5.0]),
    ]
    df = with_extra_columns(
        make_embeddings_df(
            spark, [*enumerate(invalid_embeddings), *valid_rows, (None, [-1.0])]
        ),
        "vector",
        "n_links",
        "cap",
    )
    expected = [(n, 0, n, True) for n in [*range(12), 22, None]] + [
        (23, 1, 23, True)
    ] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert sorted(
        map(tuple, find_embedding_duplicates(df).collect()), key=str
    ) == sorted(expected, key=str)
    assert find_embedding_duplicates(df.limit(0)).count() == 0
