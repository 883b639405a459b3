"""Tests for the shuffle and memory costs of jobs that write to the lake. All rows are synthetic."""

import datetime as dt
import re
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from pulselake.datasets import HEALTH
from pulselake.operators import lookup
from pulselake.plans.loading import import_history, merge_exports
from pulselake.quality import repairs
from pulselake.queries.index import all_jobs
from pulselake.sources import tables
from tests.rows import (
    DAY,
    INPUT_TABLES,
    parse_timestamp,
    make_df,
    make_reading,
    make_record,
    make_workout_session,
    make_upload,
    values,
    write_part,
)
from tests.stops import stopping_at

READINGS, ACCOUNTS = 3000, 30


class WriteMetrics(NamedTuple):
    path: str
    plan: str
    open_files: int


@pytest.fixture(scope="module")
def history_dir(spark, tmp_path_factory):
    """Write three days of readings, an export correction (account 1), an erasure request (2) and a stream record (99)."""
    days = [DAY - dt.timedelta(days=3 * n // READINGS) for n in range(READINGS)]
    detail = {
        "bucket": {"name": "raw-zone"},
        "object": {"key": f"1/{HEALTH.file_name(DAY)}"},
    }
    event = {
        "event_id": "a",
        "event_time": parse_timestamp("2025-02-01"),
        "source": "aws.s3",
        "detail_type": "Object Created",
    }
    rows_by_table = {
        tables.HEALTH_READINGS: [
            make_reading(f"{day} 08:00", n % ACCOUNTS, day, active_energy_kj=n)
            for n, day in enumerate(days)
        ],
        tables.WORKOUT_SESSIONS: [make_workout_session(f"{DAY} 07:00")],
        tables.EXPORT_FILES: [make_upload(1, f"{DAY} 09:00,100")],
        tables.STREAM_RECORDS: [
            make_record(1, {"kind": "health", "date": str(DAY)}, account_id=99)
        ],
        tables.OBJECT_EVENTS: [event | {"version_id": 1, "detail": detail}],
        tables.ERASURE_REQUESTS: [
            {"account_id": 2, "requested_at": parse_timestamp("2025-02-01")}
        ],
    }
    folder = tmp_path_factory.mktemp("history")
    for table in INPUT_TABLES:
        write_part(folder, table, rows_by_table[table])
    return str(folder)


@pytest.fixture
def run(spark, history_dir, monkeypatch, capsys):
    """Provide a job runner that returns the result rows and the executed plans for each write and the result."""
    writes = []
    original_write = DataFrameWriter.parquet

    def collect_and_record_metrics(df: DataFrame, path: str) -> list:
        rows = df.collect()
        df.explain("formatted")
        max_open_files = int(
            df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        writes.append(WriteMetrics(path, capsys.readouterr().out, max_open_files))
        return rows

    def record_metrics_and_write(writer, path):
        collect_and_record_metrics(writer._df, path)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_metrics_and_write)
    return lambda job: (
        collect_and_record_metrics(all_jobs()[job](spark, history_dir), "result"),
        writes,
    )


def get_large_shuffle_row_counts(writes: list[WriteMetrics]) -> list[float]:
    """Return the row counts of shuffles that move at least half a day's readings."""
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)",
        "".join(write.plan for write in writes),
    )
    return [count for count in map(float, counts) if count >= READINGS / 6]


@pytest.mark.parametrize(("words", "most_doubtful"), [(1, 2000), (2**19, 510)])
def test_bloom_filter_preserves_rows_and_matches_at_any_saturation(
    spark, monkeypatch, words, most_doubtful
):
    monkeypatch.setattr(lookup, "_FILTER_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id, 1999) AS id")
    lookup_df = spark.range(0, 2000, 4).selectExpr("int(nullif(id, 0)) AS id")
    unmatched_df, candidates_df = lookup.split_by_bloom_filter(df, lookup_df, ["id"])
    assert values(unmatched_df.union(candidates_df)) == values(df)
    assert candidates_df.count() <= most_doubtful
    assert values(lookup.bloom_semi_join(df, lookup_df.union(lookup_df), ["id"])) == [
        (n,) for n in range(4, 2000, 4)
    ]


def test_version_restore_shuffles_history_only_on_initial_load(run):
    daily_counts, writes = run("restore_lake_version")
    changed_rows = sorted(
        row
        for row in daily_counts
        if (row.dataset, row.activity_date) == ("health", DAY)
    )
    assert [(row.cleaned_rows, row.curated_rows) for row in changed_rows] == [
        (n, n) for n in (1000, 1000, 967, 1000)
    ]
    assert get_large_shuffle_row_counts(writes) == [READINGS]


def test_fill_days_from_stream_shuffles_history_only_on_initial_load(run):
    daily_counts, writes = run("fill_days_from_stream")
    health_counts = [row for row in daily_counts if row.dataset == "health"]
    assert (
        sum(row.exported_rows for row in health_counts),
        sum(row.live_rows for row in health_counts),
    ) == (READINGS - 33, 1)
    assert get_large_shuffle_row_counts(writes) == [READINGS]


def test_announced_exports_are_loaded_and_counted_without_reshuffling_history(run):
    daily_counts, writes = run("load_announced_exports")
    [row] = [row for row in daily_counts if row.loaded_rows]
    assert (
        row.cleaned_rows,
        row.loaded_rows,
        row.loaded_exports,
        row.curated_rows,
    ) == (967, 1, 1, 967)
    assert get_large_shuffle_row_counts(writes) == [READINGS]


def test_erasure_does_not_shuffle_rows_of_other_accounts(run):
    daily_counts, writes = run("erase_accounts")
    for zone in ("cleaned_health", "curated_health"):
        assert (
            sum(row.rows_after for row in daily_counts if row.dataset == zone)
            == READINGS - READINGS // ACCOUNTS
        )
    assert get_large_shuffle_row_counts(writes) == [READINGS]


@pytest.mark.parametrize(
    "job",
    [
        "backfill_curated_health",
        "query_published_tables",
        "register_curated_tables",
        "append_exports_to_cleaned",
        "merge_health_exports",
        "run_workflow_appending",
        "quarantine_implausible_readings",
    ],
)
def test_partitioned_writes_avoid_in_memory_sort(spark, run, job):
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    partitioned_writes = [
        write
        for write in run(job)[1]
        if re.search(r"/(cleaned|curated)/\w+$", write.path)
    ]
    partition_counts = re.findall(
        r"(\d+)\), REBALANCE_PARTITIONS_BY_COL",
        "".join(write.plan for write in partitioned_writes),
    )
    assert max(map(int, partition_counts)) <= bypass_threshold
    assert min(write.open_files for write in partitioned_writes) > 3


def test_multi_day_merge_stages_each_day_in_separate_files(spark, lake):
    days = [DAY - dt.timedelta(days=n) for n in range(40)]
    history = [
        make_reading(f"{day} 08:00", account_id)
        for day in days
        for account_id in (1, 2)
    ]
    import_history(lake, HEALTH, make_df(spark, tables.HEALTH_READINGS, history))
    cleaned_table = lake.cleaned(HEALTH)
    files_df = make_df(spark, tables.EXPORT_FILES, [make_upload(1, f"{DAY} 09:00,100")])
    with stopping_at(cleaned_table.path):
        merge_exports(lake, HEALTH, files_df)
    staged_file_days = set(
        values(
            cleaned_table.staged_leftovers(),
            "input_file_name()",
            "make_date(year, month, day)",
        )
    )
    assert {day for _, day in staged_file_days} == set(days)
    assert len({file for file, _ in staged_file_days}) == len(staged_file_days)


def test_deduplication_shuffles_readings_once(run):
    rows, writes = run("dedupe_cleaned_health")
    assert len(rows) == READINGS
    assert get_large_shuffle_row_counts(writes) == [READINGS]


def test_skewed_timestamp_is_deduplicated_exactly_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(repairs, "_TASK_ROWS", 400)
    previous_day = DAY - dt.timedelta(days=1)
    skewed_rows = [
        make_reading(str(DAY), 1, day, active_energy_kj=n)
        for n in range(1000)
        for day in (previous_day, DAY, DAY)
    ]
    keys = [(str(DAY), 2), (None, 2), (str(DAY), None)]
    other_rows = [
        make_reading(timestamp, account_id, day)
        for timestamp, account_id in keys
        for day in (previous_day, DAY)
    ]
    deduplicated_df = repairs.deduplicate_readings(
        make_df(spark, tables.HEALTH_READINGS, skewed_rows + other_rows)
    )
    actual = values(
        deduplicated_df,
        "account_id",
        "day(date)",
        "day(export_date)",
        "copies",
        "spark_partition_id()",
    )
    null_key_rows = [(None, 30, 29, 1), (None, 30, 30, 1)], [
        (2, None, 29, 1),
        (2, None, 30, 1),
    ]
    assert [row[:-1] for row in actual] == [
        *null_key_rows[0],
        *[(1, 30, 30, 2)] * 1000,
        *null_key_rows[1],
        (2, 30, 30, 1),
    ]
    assert len({row[-1] for row in actual if row[0] == 1}) >= 5
