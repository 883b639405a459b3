"""Test compaction and migration of the cleaned zone."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulselake.cli import main
from pulselake.datasets import HEALTH, WORKOUTS
from pulselake.plans.compaction import compact, file_inventory
from pulselake.plans.loading import import_history
from pulselake.plans.migration import migrate_zone
from pulselake.plans.publishing import curate_days
from pulselake.sources.partitioned import RowCountMismatch
from pulselake.sources.tables import HEALTH_READINGS
from tests.comparing import assert_same_rows
from tests.rows import DAY, parse_timestamp, data_files, make_df, make_reading, values
from tests.stops import stopping_at


@pytest.fixture
def fragmented(lake):
    """Return a table with three files each in the January 30 and null partitions, and one in January 29."""
    for timestamps in (
        ["2025-01-29", "2025-01-30", None],
        ["2025-01-30", None],
        ["2025-01-30", None],
    ):
        import_history(
            lake,
            HEALTH,
            make_df(
                lake.spark, HEALTH_READINGS, [make_reading(time) for time in timestamps]
            ),
        )
    return lake.cleaned(HEALTH)


def test_compaction_rewrites_only_fragmented_partitions(fragmented):
    rows_before = fragmented.read().toArrow()
    files_before = data_files(fragmented.path)
    assert values(compact(fragmented), "day", "files") == [(None, 3), (29, 1), (30, 3)]
    assert values(file_inventory(fragmented), "day", "files") == [
        (None, 1),
        (29, 1),
        (30, 1),
    ]
    assert_same_rows(fragmented.read(), rows_before)
    assert [
        "day=29" in file for file in files_before & data_files(fragmented.path)
    ] == [True]


def test_compaction_of_unwritten_zone_is_noop(lake):
    assert compact(lake.cleaned(WORKOUTS)).isEmpty()


def test_compaction_retry_does_not_lose_or_duplicate_rows(fragmented):
    rows_before = fragmented.read().toArrow()
    with stopping_at(fragmented.path, losing="year=2025/month=1/day=30"):
        compact(fragmented)
    compact(fragmented)
    assert_same_rows(fragmented.read(), rows_before)


@pytest.mark.parametrize("day", [None, DAY])
def test_curation_after_interrupted_compaction_preserves_partitions(
    lake, fragmented, day
):
    with stopping_at(fragmented.path, losing="year=2025/month=1/day=30"):
        compact(fragmented)
    curate_days(lake, HEALTH, day, day)
    assert lake.curated(HEALTH).read().filter("day = 30").count() == 3


def test_compaction_splits_large_partition_evenly_by_target_file_size(spark, lake):
    table = lake.table("big", "id bigint", ["part"])
    spark.range(0, 120_000, numPartitions=12).selectExpr(
        "xxhash64(id) AS id", "1 AS part"
    ).write.parquet(table.path, partitionBy="part")
    compact(table, file_inventory(table).first().bytes // 3 + 1)
    rows_per_file = [
        count
        for _, count in values(table.read().groupBy("_metadata.file_name").count())
    ]
    assert (
        len(rows_per_file) == 3
        and sum(rows_per_file) == 120_000
        and max(rows_per_file) < 1.5 * min(rows_per_file)
    )


def write_legacy_file(root: Path, file_name: str, **columns: pa.Array) -> None:
    partition_dir = root / "year=2025/month=1/day=30"
    partition_dir.mkdir(parents=True, exist_ok=True)
    start = pa.array([parse_timestamp("2025-01-30 07:00")], pa.timestamp("ns"))
    pq.write_table(pa.table({"start": start, **columns}), partition_dir / file_name)


def test_migration_casts_mixed_types_to_declared_schema(lake, tmp_path):
    legacy_dir = tmp_path / "legacy"
    write_legacy_file(
        legacy_dir,
        "a.parquet",
        step_count=pa.array([10]),
        max_heart_rate_bpm=pa.array([150]),
    )
    write_legacy_file(
        legacy_dir,
        "b.parquet",
        max_heart_rate_bpm=pa.array([150.5]),
        step_count=pa.array([20.0]),
    )
    write_legacy_file(
        legacy_dir, "no suffix [1]", step_count=pa.nulls(1), unused=pa.array(["x"])
    )
    migrate_zone(lake, WORKOUTS, str(legacy_dir), account_id=9)
    main(
        [
            "migrate",
            "--root",
            lake.root,
            "--dataset",
            "workouts",
            "--legacy",
            str(legacy_dir),
            "--account",
            "9",
        ]
    )
    migrated_df = lake.spark.read.parquet(lake.cleaned(WORKOUTS).path)
    assert migrated_df.dtypes == lake.cleaned(WORKOUTS).read().dtypes
    assert values(
        migrated_df,
        "step_count",
        "max_heart_rate_bpm",
        "account_id",
        "export_date",
        "hour(start)",
    ) == [
        (None, None, 9, DAY, 7),
        (10, 150, 9, DAY, 7),
        (20, 150.5, 9, DAY, 7),
    ]


def test_migration_fails_on_lossy_cast(lake, tmp_path):
    write_legacy_file(
        tmp_path / "legacy", "half_a_step.parquet", step_count=pa.array([0.5])
    )
    with pytest.raises(Exception, match="half_a_step.parquet"):
        migrate_zone(lake, WORKOUTS, str(tmp_path / "legacy"))
    assert not lake.cleaned(WORKOUTS).partitions()


def test_row_count_mismatch_leaves_lake_unchanged(lake, fragmented, tmp_path):
    write_legacy_file(
        tmp_path / "legacy",
        "misfiled.parquet",
        date=pa.array([parse_timestamp("2025-01-29")]),
    )
    files_before = data_files(fragmented.path)
    with pytest.raises(RowCountMismatch):
        migrate_zone(lake, HEALTH, str(tmp_path / "legacy"))
    fragmented.recover()
    assert data_files(fragmented.path) == files_before
