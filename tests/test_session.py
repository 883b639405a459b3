"""Tests that library defaults never override explicit session config or persist after a job ends."""

from contextlib import ExitStack
from pathlib import Path

import pytest

from pulselake.session import default_settings
from pulselake.sources.tables import STREAM_RECORDS
from pulselake.streaming.heart_rate import track_latest_heart_rate
from pulselake.streaming.runner import DRAIN, await_all, for_each_batch

CHOSEN = "spark.sql.shuffle.partitions"
LEFT_OPEN = "spark.sql.files.maxRecordsPerFile"


def test_defaults_apply_only_to_unset_keys_and_are_reverted_on_failure(spark):
    with pytest.raises(InterruptedError), default_settings(
        spark, {CHOSEN: "3", LEFT_OPEN: "5"}
    ):
        assert (spark.conf.get(CHOSEN), spark.conf.get(LEFT_OPEN)) == ("8", "5")
        raise InterruptedError
    assert (spark.conf.get(CHOSEN), spark.conf.get(LEFT_OPEN, None)) == ("8", None)


def test_default_persists_until_last_overlapping_context_exits(spark):
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(default_settings(spark, {LEFT_OPEN: "5"}))
    first_stack.close()
    assert spark.conf.get(LEFT_OPEN) == "5"
    second_stack.close()
    assert spark.conf.get(LEFT_OPEN, None) is None


def test_stream_uses_rocksdb_state_store_and_restores_session_config(
    spark, lake, odd_dir
):
    original_conf = spark.conf.getAll
    track_latest_heart_rate(
        lake, STREAM_RECORDS.stream(spark, odd_dir), DRAIN
    ).awaitTermination()
    assert (
        "RocksDBStateStoreProvider"
        in Path(lake.checkpoint("latest_heart_rate"), "offsets", "0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_await_all_stops_remaining_queries_when_one_fails(spark, lake, odd_dir):
    def fail_batch(_batch, _batch_id):
        raise RuntimeError("failed on purpose")

    records_df = STREAM_RECORDS.stream(spark, odd_dir)
    healthy_query = for_each_batch(
        records_df, lambda _batch, _batch_id: None, lake.checkpoint("healthy"), 1
    )
    with pytest.raises(Exception, match="failed on purpose"):
        await_all(
            [
                healthy_query,
                for_each_batch(records_df, fail_batch, lake.checkpoint("failing"), 1),
            ]
        )
    assert not healthy_query.isActive
