"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import shutil
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from pulselake.datasets import HEALTH, WORKOUTS
from pulselake.queries.expected_sql import expected_sql
from pulselake.sources.catalog import new_database_name
from pulselake.sources.storage import Storage
from pulselake.sources.tables import (
    EXPORT_FILES,
    HEALTH_READINGS,
    OBJECT_EVENTS,
    STREAM_RECORDS,
    InputTable,
)
from pulselake.streaming import arrivals, curation, heart_rate, landing, windows
from pulselake.streaming.runner import DRAIN, await_all
from tests import odd_tables
from tests.comparing import assert_same_rows, run_sql
from tests.rows import parse_timestamp, make_record, make_upload, values, write_part
from tests.stops import SimulatedCrash, stopping_at


@dataclass(frozen=True)
class StreamingJob:
    source: InputTable
    start: Callable
    read: Callable


def make_job(
    source: InputTable, start_query: Callable, get_table: Callable
) -> StreamingJob:
    return StreamingJob(
        source,
        lambda lake, df, _: [start_query(lake, df, DRAIN)],
        lambda lake: get_table(lake).read(),
    )


def make_curation_job(dataset) -> StreamingJob:
    def start_query(lake, files_df, interval):
        return arrivals.process_new_exports(
            lake, dataset, files_df, new_database_name(), interval
        )

    return make_job(EXPORT_FILES, start_query, lambda lake: lake.curated(dataset))


JOBS = {
    "land_record_stream": make_job(
        STREAM_RECORDS, landing.land_records, landing.landed_records
    ),
    "route_failed_records": StreamingJob(
        STREAM_RECORDS,
        lambda lake, df, _: [landing.route_records(lake, df, DRAIN)],
        landing.routed_records,
    ),
    "stream_ingest_volume": make_job(
        STREAM_RECORDS, landing.monitor_volume, landing.ingest_volume
    ),
    "match_arrival_events": make_job(
        OBJECT_EVENTS, arrivals.fire_triggers, arrivals.load_triggers
    ),
    "curate_health_on_arrival": make_curation_job(HEALTH),
    "curate_workouts_on_arrival": make_curation_job(WORKOUTS),
    "stream_curate_health": make_job(
        STREAM_RECORDS, curation.curate_health_messages, curation.live_health
    ),
    "stream_workout_summary": make_job(
        STREAM_RECORDS,
        curation.summarize_workout_messages,
        curation.live_workout_summary,
    ),
    "stream_sliding_heart_rate": make_job(
        STREAM_RECORDS, windows.slide_heart_rate, windows.heart_rate_windows
    ),
    "stream_wear_sessions": StreamingJob(
        STREAM_RECORDS,
        lambda lake, df, _: [windows.track_wear(lake, df, DRAIN)],
        windows.wear_sessions,
    ),
    "stream_workout_heart_rate": make_job(
        STREAM_RECORDS, windows.join_workout_heart_rate, windows.workout_heart_rates
    ),
    "stream_latest_heart_rate": make_job(
        STREAM_RECORDS,
        heart_rate.track_latest_heart_rate,
        heart_rate.latest_heart_rates,
    ),
    "stream_heart_rate_alerts": StreamingJob(
        STREAM_RECORDS,
        lambda lake, df, history_df: [
            heart_rate.raise_heart_rate_alerts(lake, df, history_df, DRAIN)
        ],
        lambda lake: heart_rate.heart_rate_alerts(lake).read(),
    ),
}


def delete_last_checkpoint_commit(lake) -> None:
    """Force a replay of each query's last batch by simulating a crash between its write and its commit."""
    for commits_dir in Path(lake.root, "checkpoints").glob("*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("name", JOBS)
def test_output_is_independent_of_batching_restarts_and_replays(
    spark, lake, odd_dir, tmp_path, name
):
    source, start_queries, read_output = vars(JOBS[name]).values()
    rows = odd_tables.build()[source]
    Random(1).shuffle(rows)

    def process_available():
        await_all(
            start_queries(
                lake,
                source.stream(spark, str(tmp_path)),
                HEALTH_READINGS.read(spark, odd_dir),
            )
        )

    write_part(tmp_path, source, rows[: len(rows) // 2])
    process_available()
    write_part(tmp_path, source, rows[len(rows) // 2 : -3], days_old=30)
    process_available()
    delete_last_checkpoint_commit(lake)
    write_part(tmp_path, source, rows[-3:])
    process_available()
    process_available()

    expected = run_sql(expected_sql(name), odd_dir)
    assert_same_rows(read_output(lake).select(expected.column_names), expected)


@pytest.fixture
def send(spark, lake, tmp_path):
    """Return a helper that writes messages to the source and runs the given job on all available input."""
    record_ids = iter(range(1000))

    def send_messages(start_query: Callable, *messages: dict) -> None:
        write_part(
            tmp_path,
            STREAM_RECORDS,
            [make_record(next(record_ids), message) for message in messages],
        )
        start_query(
            lake, STREAM_RECORDS.stream(spark, str(tmp_path)), DRAIN
        ).awaitTermination()

    return send_messages


def make_heart_rate_message(date: str, bpm: int = 60) -> dict:
    return {
        "kind": "health",
        "date": date,
        "heart_rate_max_bpm": bpm,
        "heart_rate_min_bpm": bpm,
    }


def test_late_message_merges_sessions_across_midnight(lake, send):
    send(
        windows.track_wear,
        make_heart_rate_message("2025-01-30 23:45"),
        make_heart_rate_message("2025-01-31 00:15"),
        make_heart_rate_message("2025-01-31 00:30:01"),
    )
    assert windows.wear_sessions(lake).count() == 3
    send(windows.track_wear, make_heart_rate_message("2025-01-31 00:00"))
    assert values(windows.wear_sessions(lake), "first_time", "messages") == [
        (parse_timestamp("2025-01-30 23:45"), 3),
        (parse_timestamp("2025-01-31 00:30:01"), 1),
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_windows_spanning_midnight_count_messages_from_both_days(lake, send, order):
    for date in ["2025-01-30 23:58", "2025-01-31 00:02"][::order]:
        send(windows.slide_heart_rate, make_heart_rate_message(date))
    counts = values(windows.heart_rate_windows(lake).read(), "window_start", "messages")
    assert [message_count for _, message_count in counts] == [1, 2, 2, 1]


def test_reading_updates_multi_day_workout(lake, send):
    job = windows.join_workout_heart_rate
    send(
        job,
        {"kind": "workout", "start": "2025-01-28 12:00", "duration": "50:00:00"},
        make_heart_rate_message("2025-01-29", 100),
    )
    send(
        job,
        make_heart_rate_message("2025-01-30 13:59:59", 120),
        make_heart_rate_message("2025-01-30 14:00", 200),
    )
    assert values(
        windows.workout_heart_rates(lake).read(), "readings", "peak_bpm", "mean_bpm"
    ) == [(2, 120, 110)]


def test_reading_after_midnight_joins_workout_without_scanning_unrelated_partitions(
    lake, send
):
    job = windows.join_workout_heart_rate
    start_times = ("2024-06-01 08:00", "2024-12-31 23:30")
    send(
        job,
        *(
            {"kind": "workout", "start": start, "duration": "1:00:00"}
            for start in start_times
        ),
        make_heart_rate_message(start_times[0], 90),
    )
    # Deliberately corrupt the old partition's files so that the batch fails if it opens any of them.
    old_files = list(Path(lake.root, "state").glob("**/month=6/day=1/*.parquet"))
    for file in old_files:
        file.write_text("junk")
    send(job, make_heart_rate_message("2025-01-01 00:10", 130))
    assert len(old_files) == 2
    rates = values(
        windows.workout_heart_rates(lake).read(), "start", "readings", "peak_bpm"
    )
    assert rates == [
        (parse_timestamp(start_times[0]), 1, 90),
        (parse_timestamp(start_times[1]), 1, 130),
    ]


def test_recovers_from_crash_between_state_write_and_output_rebuild(lake, send):
    send(windows.slide_heart_rate, make_heart_rate_message("2025-01-30 12:00"))
    with stopping_at(
        windows.heart_rate_windows(lake).path, losing="year=2025/month=1/day=30"
    ):
        send(windows.slide_heart_rate, make_heart_rate_message("2025-01-30 12:01"))
    send(windows.slide_heart_rate)
    assert values(windows.heart_rate_windows(lake).read(), "messages") == [(2,)] * 3


@pytest.mark.parametrize("stored", [60, 600])
def test_single_message_writes_three_windows_regardless_of_partition_size(
    lake, send, stored
):
    send(
        windows.slide_heart_rate,
        *(
            make_heart_rate_message(f"2025-01-30 {n // 30:02}:{n % 30 * 2:02}")
            for n in range(stored)
        ),
    )
    send(windows.slide_heart_rate, make_heart_rate_message("2025-01-30 01:01", 99))
    table = windows.heart_rate_windows(lake)
    assert values(table.log.read().filter("revision = 1"), "peak_bpm") == [(99,)] * 3
    rows_before_compaction = table.read().toArrow()
    table.fold()
    assert_same_rows(table.log.read().drop("revision"), rows_before_compaction)


def test_compacted_partial_aggregates_preserve_weighted_mean_after_replay(lake, send):
    for bpm in (60, 70, 110):
        send(windows.slide_heart_rate, make_heart_rate_message("2025-01-30 12:00", bpm))
    table = windows.heart_rate_windows(lake)
    table.fold()
    assert values(table.log.read(), "messages", "mean_mid_bpm") == [(3, 80)] * 3
    delete_last_checkpoint_commit(lake)
    send(windows.slide_heart_rate, make_heart_rate_message("2025-01-30 12:00", 40))
    assert (
        values(table.read(), "messages", "peak_bpm", "mean_mid_bpm")
        == [(4, 110, 70)] * 3
    )


def test_batch_spanning_full_day_does_not_read_existing_state_rows(lake, send):
    send(
        windows.slide_heart_rate,
        *(make_heart_rate_message(f"2025-01-30 {hour:02}:30") for hour in range(24)),
    )
    [state_file] = Path(lake.root, "state").glob("**/*.parquet")
    # Deliberately corrupt the row data but keep the Parquet footer, so that the batch fails if it reads any row.
    content = state_file.read_bytes()
    footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
    state_file.write_bytes(content[:4] + footer.rjust(len(content) - 4, b"\xff"))
    state_file.with_name(f".{state_file.name}.crc").unlink()
    send(
        windows.slide_heart_rate,
        make_heart_rate_message("2025-01-30 00:31", 100),
        make_heart_rate_message("2025-01-30 23:31", 100),
    )
    updated_df = windows.heart_rate_windows(lake).read().filter("messages = 2")
    assert values(updated_df, "peak_bpm", "mean_mid_bpm") == [(100, 80)] * 6


def test_routing_writes_a_batch_once(lake, send, monkeypatch):
    original_write = DataFrameWriter.parquet
    written_paths = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_paths.append(path) or original_write(writer, path),
    )
    send(
        landing.route_records, make_heart_rate_message("2025-01-30"), {"kind": "other"}
    )
    assert len(written_paths) == 1 and not any(Path(lake.root, "_routing").iterdir())
    assert values(landing.routed_records(lake), "record_id", "route") == [
        (0, "data"),
        (1, "errors"),
    ]


def test_crash_between_route_commits_causes_no_data_loss_or_duplicates(lake, send):
    original_move = Storage.move

    def move_or_crash(storage: Storage, source: str, target: str) -> None:
        if "/raw/errors/" in target:
            raise SimulatedCrash("stopped on purpose")
        original_move(storage, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Storage, "move", move_or_crash)
        send(
            landing.route_records,
            make_heart_rate_message("2025-01-30"),
            {"kind": "other"},
        )
    send(landing.route_records)
    assert values(landing.routed_records(lake), "record_id", "route") == [
        (0, "data"),
        (1, "errors"),
    ]


def test_enabling_routing_preserves_previously_landed_records(lake, send):
    send(landing.land_records, make_heart_rate_message("2025-01-30"), {"kind": "other"})
    send(landing.land_records, {"kind": "other"})
    delete_last_checkpoint_commit(lake)
    send(landing.route_records, make_heart_rate_message("2025-01-31"))
    routes = values(landing.routed_records(lake), "record_id", "route")
    assert routes == [(0, "data"), (1, "data"), (2, "errors"), (3, "data")]


def test_catalog_is_updated_after_each_load(spark, lake, database, tmp_path):
    for version, day in enumerate((29, 30)):
        write_part(tmp_path, EXPORT_FILES, [make_upload(version, f"2025-01-{day}")])
        files_df = EXPORT_FILES.stream(spark, str(tmp_path))
        arrivals.process_new_exports(
            lake, HEALTH, files_df, database, DRAIN
        ).awaitTermination()
        assert values(spark.table(f"{database}.healthdata"), "day") == [(day,)]


def test_running_query_writes_output_at_trigger_interval(spark, lake, tmp_path):
    write_part(tmp_path, STREAM_RECORDS, [make_record(1, "first")])
    query = landing.land_records(
        lake, STREAM_RECORDS.stream(spark, str(tmp_path)), interval=1
    )
    try:
        query.processAllAvailable()
        write_part(tmp_path / "next", STREAM_RECORDS, [make_record(2, "second")])
        shutil.move(
            next((tmp_path / "next").glob("*/*.parquet")),
            tmp_path / "stream_records.parquet",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(landing.landed_records(lake).read(), "value") == [
        ("first",),
        ("second",),
    ]
