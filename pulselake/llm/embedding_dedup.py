"""Find near-duplicate embeddings: assign vectors to spherical caps, join on cap, verify by cosine similarity.

Caps shrink as the table grows, so each holds about ``CAP_ROWS`` unrelated vectors at any scale. The join first
shuffles only ids and 128-bit sketches; a full vector is shuffled only to caps that contain a similar sketch.

Duplicate clusters can be very large, so identical vectors are collapsed into one node up front. In an oversized
cap, the vectors within half the threshold angle of a pivot form a *clique*: every pair is linked, and is counted
without being compared. The rest of the cap is split into blocks, and each pair of blocks is compared in its own
*tile*.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulselake.functions.sql import aliased_columns, quoted, with_columns
from pulselake.llm.arrays import iter_group_pairs
from pulselake.llm.batches import (
    Columns,
    lists_by_row,
    map_batches,
    map_groups,
    to_numpy_columns,
)
from pulselake.llm.cap_filters import CapFilters, max_sketch_distance
from pulselake.llm.components import propagate_component_min, compute_star_links
from pulselake.operators.lookup import skew_aware_join
from pulselake.sources.workspace import Store, materialize, scratch_tables

MIN_COSINE = 0.95
MISS_PROBABILITY = 1e-5
CAP_ROWS = 32
BLOCK_ROWS = 256

_TILE_KEY = ["cap", "low", "high"]
_DECODED_SCHEMA = "node long, scaled array<double>, norm double, sketch struct<a: long, b: long>, caps array<long>"
_MEMBERS_SCHEMA = "cap long, low long, high long, block long, node long, clique long"
_IS_VALID_VECTOR = "exists(vector, x -> x != 0) AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
_DECODE_BATCH_SIZE = 1024


def find_embedding_duplicates(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = MIN_COSINE,
    miss_probability: float = MISS_PROBABILITY,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id`` (the key), ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``. There are no false
    positives, and a pair exactly at the threshold is missed with a probability of about ``miss_probability``.
    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is the minimum
    key in the connected component (null only if all its keys are null), and ``kept`` flags the rows with that key.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked. Neither are vectors
    of different dimensions. ``block_rows`` only controls the tile size.
    """
    if not (0.5 <= min_cosine <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_cosine must be from 0.5 to 1, and miss_chance between 0 and 1"
        )
    vectors_df = embeddings.selectExpr(
        f"{quoted(key)} AS vec_id", f"CAST({quoted(vector)} AS ARRAY<DOUBLE>) AS vector"
    )
    with scratch_tables(vectors_df.sparkSession) as store:
        nodes = (
            vectors_df.filter(_IS_VALID_VECTOR)
            .groupBy("vector")
            .agg(*aliased_columns(copies="count(*)", leader="min(vec_id)"))
        )
        nodes = store(with_columns(nodes, node="monotonically_increasing_id()"))
        decoded_nodes = store(
            _decode_nodes(nodes, min_cosine, miss_probability / 2, seed).join(
                nodes.select("node", "copies"), "node"
            )
        )
        entries = decoded_nodes.selectExpr("node", "sketch", "explode(caps) AS cap")
        oversized_caps = store(
            entries.groupBy("cap").count().filter(f"count > {block_rows}")
        )
        cliques = store(
            _assign_cliques(
                decoded_nodes, entries.join(oversized_caps, "cap"), min_cosine, store
            )
        )
        tile_members = _assign_tiles(
            decoded_nodes, cliques, oversized_caps, block_rows, store
        )

        candidates = map_groups(
            tile_members,
            _TILE_KEY,
            partial(
                _filter_by_sketch, max_sketch_distance(min_cosine, miss_probability / 2)
            ),
            _MEMBERS_SCHEMA,
        )
        verify = partial(_verify_candidates, min_cosine)
        verified_links = store(
            map_groups(
                candidates.join(decoded_nodes, "node"),
                _TILE_KEY,
                verify,
                "node long, parent long, n_links long",
            )
        )
        links = verified_links.unionByName(_build_clique_links(cliques))
        components = propagate_component_min(
            nodes.select("node", "leader"),
            links.filter("node != parent"),
            "leader",
            store,
        )
        link_counts = links.groupBy("node").agg(
            *aliased_columns(n_links="sum(n_links)")
        )
        node_results = (
            nodes.drop("leader")
            .join(components, "node")
            .join(link_counts, "node", "left")
        )
        output_cols = aliased_columns(
            n_links="nvl(n_links, 0) + nvl(copies, 1) - 1",
            component_id="nvl(leader, vec_id)",
            kept="vec_id <=> nvl(leader, vec_id)",
        )
        return materialize(
            skew_aware_join(vectors_df, node_results, ["vector"], "left").select(
                "vec_id", *output_cols
            ),
            "embedding-groups",
        )


def _decode_nodes(
    nodes: DataFrame, min_cosine: float, miss_probability: float, seed: int
) -> DataFrame:
    """Compute each node's caps and sketch. Vectors are scaled by a power of two so products can't overflow."""
    dim_counts = sorted(
        nodes.groupBy(*aliased_columns(length="size(vector)"))
        .count()
        .filter("count > 1")
        .collect()
    )
    filters_by_dim = {
        dim: CapFilters(
            dim, min(0.02, CAP_ROWS / count), min_cosine, miss_probability, seed
        )
        for dim, count in dim_counts
    }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for filter_index, (dim, cap_filters) in enumerate(filters_by_dim.items()):
                dim_batch = batch.filter(dims == dim)
                for chunk in (
                    dim_batch[start : start + _DECODE_BATCH_SIZE]
                    for start in range(0, len(dim_batch), _DECODE_BATCH_SIZE)
                ):
                    vectors = (
                        chunk["vector"].flatten().to_numpy().reshape(len(chunk), dim)
                    )
                    scaled = np.ldexp(
                        vectors,
                        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
                    )
                    norms = np.linalg.norm(scaled, axis=1)
                    row_indices, caps = cap_filters.caps(scaled / norms[:, None])
                    caps = lists_by_row(
                        row_indices,
                        caps * len(filters_by_dim) + filter_index,
                        len(chunk),
                    )
                    scaled_lists = pa.FixedSizeListArray.from_arrays(
                        scaled.ravel(), dim
                    )
                    sketches = pa.StructArray.from_arrays(
                        list(cap_filters.sketches(scaled).T), ["a", "b"]
                    )
                    yield chunk["node"], scaled_lists, norms, sketches, caps

    return map_batches(nodes.select("node", "vector"), decode_batches, _DECODED_SCHEMA)


def _assign_cliques(
    decoded_nodes: DataFrame,
    oversized_cap_entries: DataFrame,
    min_cosine: float,
    store: Store,
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique``, the pivot of the node's largest cap.

    Only nodes within half the threshold angle of their pivot are included.
    """
    primary_caps = store(
        oversized_cap_entries.groupBy("node").agg(
            *aliased_columns(cap="max_by(cap, struct(count, cap))")
        )
    )
    pivots = (
        primary_caps.groupBy("cap")
        .agg(*aliased_columns(node="min_by(node, xxhash64(node))"))
        .join(decoded_nodes, "node")
    )
    pivots = pivots.selectExpr(
        "cap", "node AS clique", "scaled AS pivot", "norm AS pivot_norm"
    )
    cosine_expr = "aggregate(zip_with(scaled, pivot, (x, y) -> x * y), 0D, (total, x) -> total + x) / norm / pivot_norm"
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    members = skew_aware_join(
        primary_caps.join(decoded_nodes, "node"), pivots, ["cap"]
    ).filter(f"{cosine_expr} >= {half_angle_cosine!r}D")
    return members.select("node", "copies", "clique")


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    clique_sizes = cliques.groupBy("clique").agg(
        *aliased_columns(members="sum(copies)")
    )
    return skew_aware_join(cliques, clique_sizes, ["clique"]).selectExpr(
        "node", "clique AS parent", "members - copies AS n_links"
    )


def _assign_tiles(
    decoded_nodes: DataFrame,
    cliques: DataFrame,
    oversized_caps: DataFrame,
    block_rows: int,
    store: Store,
) -> DataFrame:
    """Replicate each node to its block's tiles in each of its caps. A cap that isn't oversized has one block and tile.

    In an oversized cap, the largest clique fills the blocks after the ``mixed`` blocks. These clique-only blocks
    are never paired with each other.
    """
    entries = decoded_nodes.select("node", "sketch", "caps").join(
        cliques.drop("copies"), "node", "left"
    )
    entries = entries.selectExpr(
        "node", "sketch", "nvl(clique, node) AS clique", "explode(caps) AS cap"
    )
    clique_counts = (
        entries.join(oversized_caps, "cap", "left_semi")
        .groupBy("cap", "clique")
        .count()
    )
    layout_aggs = aliased_columns(
        largest="max_by(clique, count)",
        mixed=f"ceil((sum(count) - max(count)) / {block_rows})",
        pure=f"ceil(max(count) / {block_rows})",
    )
    entries = entries.join(
        store(clique_counts.groupBy("cap").agg(*layout_aggs)), "cap", "left"
    ).fillna({"mixed": 1, "pure": 0})
    entries = with_columns(
        entries.filter("mixed > 0"),
        block="IF(clique <=> largest, mixed + pmod(xxhash64(node), pure), pmod(xxhash64(node), mixed))",
        partner="explode(sequence(0L, mixed + IF(clique <=> largest, 0, pure) - 1))",
    )
    tile_cols = aliased_columns(
        low="least(block, partner)", high="greatest(block, partner)"
    )
    return entries.select("cap", *tile_cols, "block", "node", "clique", "sketch")


def _filter_by_sketch(
    max_bits: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Keep tile members whose sketch is within Hamming distance ``max_bits`` of one they must be compared with."""
    low, high, blocks, cliques = to_numpy_columns(
        batch, "low", "high", "block", "clique"
    )
    sketch_halves = [
        half.to_numpy().view(np.uint64) for half in batch["sketch"].flatten()
    ]
    is_candidate = np.zeros(len(batch), bool)
    for left, right in iter_group_pairs(bounds):
        is_similar = (
            sum(np.bitwise_count(half[left] ^ half[right]) for half in sketch_halves)
            <= max_bits
        )
        left, right = left[is_similar], right[is_similar]
        needs_comparison = (cliques[left] != cliques[right]) & (
            (blocks[left] != blocks[right]) | (low[left] == high[left])
        )
        is_candidate[left[needs_comparison]] = is_candidate[right[needs_comparison]] = (
            True
        )
    yield batch.filter(is_candidate).drop_columns("sketch").columns


def _verify_candidates(
    min_cosine: float, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Verify each tile's pairs by cosine similarity. A pair is counted only once, in its lowest shared cap."""
    low, high, blocks, cliques = to_numpy_columns(
        batch, "low", "high", "block", "clique"
    )
    nodes, norms, copies, tile_caps = to_numpy_columns(
        batch, "node", "norm", "copies", "cap"
    )
    link_counts = np.zeros(len(batch), np.int64)
    star_links = [np.empty((2, 0), np.int64)]
    for tile in (slice(start, stop) for start, stop in pairwise(bounds.tolist())):
        vectors = (
            batch["scaled"][tile]
            .flatten()
            .to_numpy()
            .reshape(tile.stop - tile.start, -1)
        )
        adjacency = (
            vectors @ vectors.T / np.outer(norms[tile], norms[tile]) >= min_cosine
        )
        adjacency &= cliques[tile, None] != cliques[tile]
        adjacency &= (blocks[tile, None] != blocks[tile]) | (
            low[tile.start] == high[tile.start]
        )
        left, right = np.nonzero(
            np.triu(
                adjacency
                & ~_shares_earlier_cap(batch["caps"][tile], tile_caps[tile.start])
            )
        )
        if len(left):
            left = left + tile.start
            right = right + tile.start
            np.add.at(link_counts, np.r_[left, right], copies[np.r_[right, left]])
            star_links.append(compute_star_links(nodes[left], nodes[right]))
    yield nodes[link_counts > 0], nodes[link_counts > 0], link_counts[link_counts > 0]
    children, parents = compute_star_links(*np.concatenate(star_links, axis=1))
    yield children, parents, np.zeros_like(children)


def _shares_earlier_cap(caps: pa.ListArray, cap: int) -> np.ndarray:
    """Return a boolean matrix marking the row pairs that share a cap with an id lower than ``cap``."""
    flat_caps = caps.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(caps)), caps.value_lengths().to_numpy())[
        flat_caps < cap
    ]
    earlier_caps, col_indices = np.unique(
        flat_caps[flat_caps < cap], return_inverse=True
    )
    membership = np.zeros((len(caps), len(earlier_caps)), np.float32)
    membership[row_indices, col_indices] = 1
    return membership @ membership.T > 0
