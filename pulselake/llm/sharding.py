"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets a score: an exponential variate derived from the hash of the row's key, divided
by the child's weight. The lowest score is selected, so selection probability is proportional to weight. Scores
are independent of siblings, so when weights change, rows move only into subtrees that gained weight or out of
those that lost weight, and never between two unchanged subtrees.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from pulselake.functions.sql import quoted, with_columns
from pulselake.llm.columns import let, unique_column_name

# Approximate number of hash buckets across all shards. Each bucket's rows are numbered by a single task.
NUM_HASH_RANGES = 2**16


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """Shard topology. A shard's ID is its index in ``shards``; rack and region weights are sums of shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not (any(weights) and all(0 <= weight < math.inf for weight in weights)):
            raise ValueError(
                "weights must be finite and not negative, and at least one must be positive"
            )

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, filling racks and regions in order."""
        racks = (shard_id // shards_per_rack for shard_id in range(num_shards))
        return cls(tuple(Shard(rack // racks_per_region, rack) for rack in racks))

    def with_shard(self, shard: Shard) -> "ShardTree":
        """Return a copy with ``shard`` added. Rows move only into its region, and within that only into its rack."""
        return ShardTree((*self.shards, shard))

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a copy with a shard in a new region. No other weight changes, so rows move only into that shard."""
        return self.with_shard(
            Shard(max(shard.region for shard in self.shards) + 1, 0, weight)
        )

    def reweighted(self, shard_id: int, weight: float) -> "ShardTree":
        """Return a copy with one shard's weight replaced. A weight of 0 drains the shard."""
        updated_shard = replace(self.shards[shard_id], weight=weight)
        return ShardTree(
            (*self.shards[:shard_id], updated_shard, *self.shards[shard_id + 1 :])
        )

    def shard_of(self, key_expr: str) -> str:
        """Return a SQL expression for a key's shard ID. Keys are hashed as strings, and all nulls share a shard."""
        paths = [
            ((shard.region, shard.rack, shard_id), shard.weight)
            for shard_id, shard in enumerate(self.shards)
        ]
        regions_expr = _subtrees_literal(
            [(path, weight) for path, weight in paths if weight > 0]
        )
        shard_expr = _select_child(
            _select_child(_select_child(regions_expr, "region") + ".children", "rack")
            + ".children",
            "shard",
        )
        return let(f"{shard_expr}.id", hashed=f"xxhash64(CAST({key_expr} AS STRING))")


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    key_col: str = "doc_id",
    tie_breakers: Sequence[str] = (),
    stretches: int = NUM_HASH_RANGES,
) -> DataFrame:
    """Add ``shard``, determined only by the key and tree, and ``slot``, a contiguous 0-based row index per shard.

    Slots are ordered by a hash of the key and ``tie_breakers``, so a shard is read in pseudorandom order. Rows
    that tie on all these columns get adjacent slots in arbitrary order. Pass ``tie_breakers`` if keys may be null
    or skewed, to spread their rows across tasks.
    """
    bucket_col = unique_column_name(df, "stretch")
    offset_col = unique_column_name(df, "offset")
    order_by = ", ".join(map(quoted, [key_col, *tie_breakers]))
    buckets_per_shard = math.ceil(stretches / len(tree.shards))
    sharded_df = with_columns(
        df,
        shard=tree.shard_of(quoted(key_col)),
        **{bucket_col: f"pmod(xxhash64({order_by}), {buckets_per_shard})"},
    )
    offset_expr = f"sum(count) OVER (PARTITION BY shard ORDER BY {bucket_col}) - count AS {offset_col}"
    # Safe to broadcast: at most one row per hash bucket, regardless of input size.
    offsets_df = (
        sharded_df.groupBy("shard", bucket_col)
        .count()
        .selectExpr("shard", bucket_col, offset_expr)
        .hint("broadcast")
    )
    rank_expr = f"row_number() OVER (PARTITION BY shard, {bucket_col} ORDER BY xxhash64({order_by}), {order_by})"
    ranked_df = with_columns(sharded_df, slot=rank_expr).join(
        offsets_df, ["shard", bucket_col], "left"
    )
    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return ranked_df.selectExpr(
        *passthrough_cols, "shard", f"{offset_col} + slot - 1 AS slot"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new ``path``, partitioned by shard and sorted by slot."""
    repartitioned_df = sharded_df.repartition(
        "shard", (sharded_df["slot"] / rows_per_file).cast("long")
    )
    writer = repartitioned_df.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)


def _subtrees_literal(leaves: list[tuple[tuple[int, ...], float]]) -> str:
    """Build a SQL array literal of subtrees from (path, weight) pairs, each with its ID, weight and children."""
    leaves_by_node = {}
    for (node_id, *subpath), weight in leaves:
        leaves_by_node.setdefault(node_id, []).append((tuple(subpath), weight))
    node_exprs = (
        f"named_struct('id', {node_id}, 'weight', {float(sum(weight for _, weight in node_leaves))!r}D"
        + (
            f", 'children', {_subtrees_literal(node_leaves)})"
            if node_leaves[0][0]
            else ")"
        )
        for node_id, node_leaves in leaves_by_node.items()
    )
    return f"array({', '.join(node_exprs)})"


def _select_child(children_expr: str, level: str) -> str:
    uniform_expr = f"(shiftrightunsigned(xxhash64(hashed, '{level}', child.id), 12) + 0.5D) / {2**52}"
    scores_expr = f"transform({children_expr}, child -> struct(-ln({uniform_expr}) / child.weight AS draw, child AS node))"
    return f"array_min({scores_expr}).node"
