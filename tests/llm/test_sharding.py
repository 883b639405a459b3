from collections import Counter

import pyarrow.parquet as pq
import pytest

from pulselake.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpus import make_documents_df, with_extra_columns

TREE = ShardTree.regular(24)
NUM_KEYS = 48_000


def count_key_moves(spark, new_tree):
    """Count keys per (old shard, new shard) pair when ``TREE`` is replaced by ``new_tree``."""
    assigned_df = spark.range(NUM_KEYS).selectExpr(
        f"{TREE.shard_of('id')} AS old", f"{new_tree.shard_of('id')} AS new"
    )
    return {
        (old, new): count
        for old, new, count in assigned_df.groupBy("old", "new").count().collect()
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = TREE.reweighted(0, 3).reweighted(9, 0)
    sizes = Counter()
    for (_, new), count in count_key_moves(spark, tree).items():
        sizes[new] += count
    assert [sizes[shard_id] for shard_id in range(24)] == pytest.approx(
        [NUM_KEYS * shard.weight / 25 for shard in tree.shards], rel=0.1
    )


def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark):
    moved = {
        pair: count
        for pair, count in count_key_moves(spark, TREE.grown()).items()
        if pair[0] != pair[1]
    }
    assert set(moved) == {(old, 24) for old in range(24)} and sum(
        moved.values()
    ) == pytest.approx(NUM_KEYS / 25, rel=0.1)
    assert count_key_moves(spark, ShardTree.regular(25)) == count_key_moves(
        spark, TREE.grown()
    )


@pytest.mark.parametrize(
    ("tree", "changed"),
    [(TREE.reweighted(5, 2), 5), (TREE.with_shard(Shard(0, 1)), 24)],
)
def test_rows_move_only_into_subtrees_that_gained_weight(spark, tree, changed):
    paths = [
        (shard.region, shard.rack, shard_id)
        for shard_id, shard in enumerate(tree.shards)
    ]
    for old, new in (
        pair for pair in count_key_moves(spark, tree) if pair[0] != pair[1]
    ):
        divergence_depth = (
            next(level for level in range(3) if paths[old][level] != paths[new][level])
            + 1
        )
        assert paths[new][:divergence_depth] == paths[changed][:divergence_depth]


def test_slots_are_contiguous_independent_of_partitioning_and_written_in_order(
    spark, tmp_path
):
    docs_df = spark.range(2000).withColumnRenamed("id", "doc_id")
    assigned_df = assign_shards(docs_df, ShardTree.regular(3), stretches=30)
    assert sorted(assigned_df.collect()) == sorted(
        assign_shards(
            docs_df.repartition(5), ShardTree.regular(3), stretches=30
        ).collect()
    )
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=100)
    written_shards = [
        [
            pq.read_table(file)["slot"].to_pylist()
            for file in shard_dir.glob("*.parquet")
        ]
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    slots_by_shard = [
        sorted(slot for file in files for slot in file) for files in written_shards
    ]
    assert sum(map(len, slots_by_shard)) == 2000 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )
    assert all(
        file == list(range(file[0], file[0] + len(file)))
        for files in written_shards
        for file in files
    )


def test_handles_edge_case_inputs(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, [None, "", "a", "a"] * 2, [None] * 4 + [7] * 4),
        "shard",
        "slot",
        "child",
        "hashed",
    )
    rows = assign_shards(docs_df, ShardTree.regular(1), tie_breakers=["text"]).collect()
    assert sorted((row.shard, row.slot, row.child, row["count"]) for row in rows) == [
        (0, n, "mine", "mine") for n in range(8)
    ]
    assert (
        assign_shards(docs_df, TREE).select("doc_id", "shard").distinct().count() == 2
    )
    assert assign_shards(docs_df.limit(0), TREE).count() == 0


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        ShardTree(tuple(Shard(0, 0, weight) for weight in weights))
