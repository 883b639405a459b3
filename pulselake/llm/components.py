"""Distributed connected components, computed without collecting the graph to the driver.

The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
alternate until every component is a star. The small-star step also merges any nodes connected within a batch.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.llm.batches import Columns, map_batches, map_groups, to_numpy_columns
from pulselake.operators.lookup import skew_aware_join
from pulselake.sources.workspace import Store

LINK_SCHEMA = "node long, parent long"


def compute_star_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a star forest that links each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_child = nodes != nodes[roots]
    return nodes[is_child], nodes[roots[is_child]]


def find_component_roots(links: DataFrame, store: Store) -> DataFrame:
    """Return each non-root node in ``links(node, parent)`` with its component's minimum node as ``parent``.

    Edge direction, duplicates and self-loops are ignored. Links are contracted before the shuffle, so a
    high-degree node has at most one parent per batch and is matched to its children only in a skew-aware join.
    """
    links = map_batches(
        links.select("node", "parent"), partial(map, _contract_links), LINK_SCHEMA
    )
    while True:
        links = store(
            map_groups(
                links, ["node"], lambda batch, _: [_contract_links(batch)], LINK_SCHEMA
            )
        )
        if _is_star_forest(links):
            return links
        grandparents = (
            links.groupBy("node")
            .agg(*aliased_columns(grandparent="min(parent)"))
            .withColumnRenamed("node", "parent")
        )
        links = skew_aware_join(links, grandparents, ["parent"], "left").selectExpr(
            "node", "nvl(grandparent, parent) AS parent"
        )


def propagate_component_min(
    nodes: DataFrame, links: DataFrame, value_col: str, store: Store
) -> DataFrame:
    """Replace ``value_col`` with its non-null minimum per component. ``nodes`` must have one row per ``node``."""
    nodes_with_root = with_columns(
        nodes.join(find_component_roots(links, store), "node", "left"),
        parent="nvl(parent, node)",
    )
    component_mins = nodes_with_root.groupBy("parent").agg(
        *aliased_columns(**{value_col: f"min({value_col})"})
    )
    return skew_aware_join(
        nodes_with_root.drop(value_col), component_mins, ["parent"]
    ).drop("parent")


def _contract_links(batch: pa.RecordBatch) -> Columns:
    return compute_star_links(*to_numpy_columns(batch, "node", "parent"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, as_child, as_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(*aliased_columns(roles="sum(as_child) + max(as_parent)"))
        .filter("roles > 1")
        .isEmpty()
    )
