"""Tests for partitioned table writes, including recovery from interrupted writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from pulselake.sources.partitioned import RowCountMismatch, as_read
from pulselake.sources.workspace import materialized, new_folder, shared_folder
from tests.rows import data_files, values
from tests.stops import stopping_at


@pytest.fixture
def table(lake):
    return lake.table("things", "id int, name string", ["part"])


@pytest.fixture
def rows(spark):
    return lambda values_sql: spark.sql(
        f"SELECT id, name, int(part) FROM VALUES {values_sql} AS t(id, name, part)"
    )


def get_table_dir(table) -> Path:
    return Path(table.path.removeprefix("file:"))


def test_unwritten_table_is_empty(table):
    assert table.partitions() == set()
    assert table.read().dtypes == [("id", "int"), ("name", "string"), ("part", "int")]
    assert table.read().isEmpty()


def test_read_lists_only_requested_partitions(table, rows):
    table.append(rows("(1, 'a', 1), (2, 'b', 2), (3, 'c', NULL)"))
    assert table.partitions() == {(1,), (2,), (None,)}
    pruned_df = table.read({(2,), (None,), (9,)})
    assert values(pruned_df) == [(2, "b", 2), (3, "c", None)]
    assert len(pruned_df.inputFiles()) == 2
    assert values(table.read().filter(table.is_in({(2,), (None,)}))) == values(
        pruned_df
    )


def test_replace_overwrites_only_specified_partitions(table, rows):
    table.append(rows("(1, 'a', 1), (2, 'b', 2), (3, 'c', 3), (4, 'd', NULL)"))
    table.replace(rows("(5, 'e', 1)"), {(1,), (2,), (None,)})
    assert values(table.read()) == [(3, "c", 3), (5, "e", 1)]


def test_append_unseen_deduplicates_by_key(table, rows):
    assert table.append_unseen(
        rows("(1, 'a', 1), (1, 'a', 1), (2, 'b', 2)"), ["id"]
    ) == {(1,), (2,)}
    assert table.append_unseen(
        rows("(1, 'a', 1), (3, 'c', 3), (3, 'c', 3)"), ["id"]
    ) == {(1,), (3,)}
    assert values(table.read(), "id") == [(1,), (2,), (3,)]


def test_append_ignores_uncommitted_files_from_killed_writer(table, rows):
    table.append(rows("(1, 'a', 1)"))
    shutil.copytree(
        get_table_dir(table) / "part=1",
        get_table_dir(table) / "_temporary/0/task_0_0000_m_000000/part=7",
    )
    table.append(rows("(2, 'b', 1)"))
    assert values(table.read(), "id") == [(1,), (2,)]


def test_upsert_preserves_other_partitions_and_cleans_up_staging(table, rows):
    table.upsert(rows("(1, 'a', 1), (2, 'b', 1), (3, 'c', 2)"), ["id"])
    unaffected_files = {
        file for file in data_files(table.path) if file.startswith("part=2")
    }
    table.upsert(rows("(2, 'B', 1), (4, 'd', 3)"), ["id"])
    assert values(table.read(), "name") == [("B",), ("a",), ("c",), ("d",)]
    assert unaffected_files < data_files(table.path)
    assert list((get_table_dir(table) / "_rewrites").iterdir()) == []


def test_rewrite_interrupted_during_overwrite_is_recovered_exactly_once(table, rows):
    table.append(rows("(1, 'a', 1), (2, 'b', 1)"))
    with stopping_at(table.path, losing="part=1"):
        table.upsert(rows("(2, 'B', 1)"), ["id"])
    assert (
        values(table.read(), "name")
        == values(table.read({(1,)}), "name")
        == [("B",), ("a",)]
    )
    assert table.read({(2,)}).isEmpty()

    table.append(rows("(3, 'c', 1)"))
    table.recover()
    assert values(table.read(), "id", "name") == [(1, "a"), (2, "B"), (3, "c")]


def test_interrupted_rewrites_are_readable_and_recoverable_for_any_staging_layout(
    table, rows
):
    table.append(rows("(1, 'a', 1), (2, 'a', NULL), (3, 'a', 3)"))
    for name, layout in [("b", as_read), ("c", None), ("d", as_read)]:
        with stopping_at(table.path, losing="part=1"):
            table.rewrite(
                rows(f"(1, '{name}', 1), (2, '{name}', NULL)"),
                {(1,), (None,), (3,)},
                layout=layout,
            )
        rows_before_recovery = values(table.read())
        table.recover()
        assert (
            rows_before_recovery
            == values(table.read())
            == [(1, name, 1), (2, name, None)]
        )
    assert values(table.staged_leftovers()) == [
        (row_id, name, part) for row_id, part in [(1, 1), (2, None)] for name in "bcd"
    ]


def test_failed_row_count_check_leaves_table_unchanged(table, rows):
    table.append(rows("(1, 'a', 1), (2, 'b', 1)"))
    original_files = data_files(table.path)
    with pytest.raises(RowCountMismatch, match="1 rows instead of 2"):
        table.rewrite(
            rows("(1, 'a', 1)"),
            {(1,)},
            before=lambda staged_df: table.check_row_counts(staged_df, {(1,): 2}),
        )
    table.recover()
    assert data_files(table.path) == original_files


def test_temp_dirs_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_folder(spark, "x").startswith(checkpoint_dir)
    with materialized(spark.range(3)) as materialized_df:
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(checkpoint_dir) and file.exists()
    assert not file.exists()


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
