"""Test jobs on a lake with existing data: incremental merges, stream message loads, erasure and versioning."""

import datetime as dt
from pathlib import Path

import pytest

from pulselake.datasets import HEALTH, WORKOUTS
from pulselake.plans.compaction import compact
from pulselake.plans.erasure import ErasureIncomplete, erase
from pulselake.plans.live_days import LiveLake, load_messages
from pulselake.plans.loading import import_history, merge_exports
from pulselake.plans.publishing import curate_days, register_curated
from pulselake.plans.versions import VersionedLake
from pulselake.queries.expected_sql import expected_sql
from pulselake.queries.loading import restore_lake_version
from pulselake.sources.tables import (
    EXPORT_FILES,
    HEALTH_READINGS,
    STREAM_RECORDS,
    WORKOUT_SESSIONS,
)
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    DAY,
    data_files,
    make_df,
    make_reading,
    make_record,
    make_upload,
    values,
)
from tests.stops import stopping_at


def import_health_readings(lake, *readings):
    import_history(lake, HEALTH, make_df(lake.spark, HEALTH_READINGS, list(readings)))


def merge(lake, *uploads):
    return merge_exports(
        lake, HEALTH, make_df(lake.spark, EXPORT_FILES, list(uploads)), recurate=True
    )


def test_merge_reads_and_registers_only_affected_partitions(spark, lake, database):
    import_health_readings(
        lake,
        *(
            make_reading(f"2024-06-{day:02}", export_date=dt.date(2024, 6, day))
            for day in range(1, 21)
        ),
    )
    merge(lake, make_upload(1, "2025-01-29", "2025-01-30"))
    register_curated(lake, database)
    curate_days(lake, HEALTH)
    # Deliberately corrupt these files so that reading any of them fails the test.
    for file in Path(lake.root).glob("cleaned/*/year=2024/*/*/*.parquet"):
        file.write_text("not Parquet")
    import_health_readings(lake, make_reading("2025-01-05"))
    affected_days = merge(lake, make_upload(2, "2025-01-31"))
    assert affected_days == {(2025, 1, day) for day in (5, 29, 30, 31)}
    assert values(
        spark.table(register_curated(lake, database, days=affected_days)[HEALTH]),
        "month",
        "day",
    ) == [(1, 31)]


@pytest.mark.parametrize("order", [1, -1])
def test_exports_supersede_messages_regardless_of_load_order(spark, lake, order):
    lake = LiveLake(spark, lake.root)
    records = [
        make_record(n, {"kind": "health", "date": f"2025-01-{day}"})
        for n, day in enumerate((29, 29, 30))
    ]
    steps = [
        lambda: load_messages(lake, HEALTH, make_df(spark, STREAM_RECORDS, records)),
        lambda: merge(lake, make_upload(1)),
    ]
    for step in [*steps[::order], steps[0]]:
        step()
    assert values(lake.curated(HEALTH).read(), "day") == [(29,)]


def test_erasure_retry_completes_without_rewriting_unaffected_partitions(
    spark, lake, database
):
    import_health_readings(
        lake,
        make_reading("2025-01-28"),
        make_reading("2025-01-29", 2),
        make_reading(str(DAY)),
        make_reading(str(DAY), 2),
        make_reading(None, 2),
    )
    curate_days(lake, HEALTH)
    cleaned_table = lake.cleaned(HEALTH)
    requests_df = spark.sql("SELECT 2L AS account_id")
    files_before = data_files(cleaned_table.path)
    with stopping_at(cleaned_table.path, losing="year=2025/month=1/day=30"):
        erase(lake, requests_df, database)
    erase(lake, requests_df, database)
    for df in (cleaned_table.read(), spark.table(f"{database}.healthdata")):
        assert values(df, "account_id", "day") == [(1, 28), (1, 30)]
    assert [
        "day=28" in file for file in files_before & data_files(cleaned_table.path)
    ] == [True]


def test_erasure_reports_staged_copies_left_by_interrupted_job(spark, lake, database):
    for account in (1, 2):
        import_health_readings(lake, make_reading(str(DAY), account))
    with stopping_at(lake.cleaned(HEALTH).path):
        compact(lake.cleaned(HEALTH))
    with pytest.raises(ErasureIncomplete, match="_rewrites"):
        erase(lake, spark.sql("SELECT 2L AS account_id"), database)


def test_interrupted_load_commits_no_version_and_restore_recovers_rows(spark, lake):
    versioned_lake = VersionedLake(lake)
    files_df = make_df(spark, EXPORT_FILES, [make_upload(1, "2025-01-31")])
    history_df = make_df(
        spark, HEALTH_READINGS, [make_reading("2025-01-28", 2), make_reading(str(DAY))]
    )
    versioned_lake.start(
        {HEALTH: history_df, WORKOUTS: make_df(spark, WORKOUT_SESSIONS, [])}
    )
    with stopping_at(f"file:{lake.root}/versioned/curated/health", after_write=True):
        versioned_lake.load(files_df)
    assert values(versioned_lake.read("cleaned", HEALTH), "day") == [(28,), (30,)]
    assert (versioned_lake.load(files_df), versioned_lake.restore(0)) == (1, 2)
    days = [
        values(versioned_lake.read("curated", HEALTH, version), "day")
        for version in (1, 2)
    ]
    assert days == [[(28,), (31,)], [(28,), (30,)]]
    assert len(list(Path(lake.root).glob("versioned/cleaned/health/*/*/day=28/*"))) == 1


def test_each_lake_version_matches_merge_of_its_uploads(spark, sample_dir):
    result_df = restore_lake_version(spark, sample_dir).filter("dataset = 'health'")
    cutoff_filter = "arrived_at < '2025-02-01'"
    for version, upload_filter in enumerate(
        ["false", cutoff_filter, "true", cutoff_filter]
    ):
        reference_sql = f"""WITH export_files AS (FROM main.export_files WHERE {upload_filter})
            SELECT date::DATE AS activity_date, count(*) AS cleaned_rows, count(*) AS curated_rows
            FROM ({expected_sql("merge_health_exports")}) WHERE date IS NOT NULL GROUP BY ALL"""
        version_df = result_df.filter(f"lake_version = {version}").select(
            "activity_date", "cleaned_rows", "curated_rows"
        )
        assert_same_rows(version_df, run_sql(reference_sql, sample_dir))
