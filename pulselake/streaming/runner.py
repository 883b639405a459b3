"""Helpers for running streaming queries: triggers, state storage and sinks."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulselake.functions.sql import with_columns
from pulselake.session import default_settings
from pulselake.sources.partitioned import Partition, PartitionedTable, as_read
from pulselake.sources.revised import MergeOnReadTable, IncrementalAggregateTable
from pulselake.sources.storage import Storage

# Trigger interval in seconds, or DRAIN to process all available data and then stop.
Interval = int | None
DRAIN: Interval = None
DEFAULT_INTERVAL: Interval = 120

# State is never evicted, so use RocksDB to keep it on disk.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: Interval
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if interval is DRAIN
        else {"processingTime": f"{interval} seconds"}
    )
    with default_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def upsert_stream(
    df: DataFrame, table: MergeOnReadTable, checkpoint: str, interval: Interval
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, writing only the rows that each micro-batch changes."""
    writer = df.writeStream.outputMode("update").foreachBatch(
        partial(table.revise, layout=as_read)
    )
    return _start_query(df.sparkSession, writer, checkpoint, interval)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: Interval,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. After a failure, the same batch is replayed."""
    return _start_query(
        df.sparkSession,
        df.writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def append_deduplicated(
    df: DataFrame,
    table: PartitionedTable,
    dedup_keys: Sequence[str],
    checkpoint: str,
    interval: Interval,
    on_batch: Callable[[int, DataFrame, set[Partition]], None] | None = None,
) -> StreamingQuery:
    """Append to ``table``, deduplicating on ``dedup_keys`` no matter how far apart duplicates arrive.

    The optional ``on_batch`` callback receives each batch's ID, rows and date partitions.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_unseen(
            batch_df, dedup_keys, on_batch and partial(on_batch, batch_id)
        )

    return for_each_batch(df, append_batch, checkpoint, interval)


def aggregate_deduplicated(
    df: DataFrame,
    dedup_table: PartitionedTable,
    dedup_keys: Sequence[str],
    aggregate_table: IncrementalAggregateTable,
    checkpoint: str,
    interval: Interval,
    add_group_keys: Callable[[DataFrame], DataFrame] = as_read,
) -> StreamingQuery:
    """Deduplicate a stream on ``dedup_keys`` and incrementally aggregate it into ``aggregate_table``.

    ``add_group_keys`` adds that table's grouping keys and must preserve each row's partition.

    ``dedup_table`` stores each row with the ID of the ``batch`` that first delivered it, and each batch aggregates
    only its own rows. A retried batch may have been partially applied, so its partitions are recomputed in full.
    """
    storage = Storage(dedup_table.spark, dedup_table.path)

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_marker = f"{dedup_table.path}/_begun/{batch_id}"
        if not (is_retry := storage.exists(start_marker)):
            storage.write_text(start_marker)
        stored_df = dedup_table.read(
            dedup_table.append_unseen(
                with_columns(batch_df, batch=f"{batch_id}L"), dedup_keys
            )
        )
        if is_retry:
            aggregate_table.restate(add_group_keys(stored_df), batch_id)
        else:
            aggregate_table.revise(
                add_group_keys(stored_df.filter(f"batch = {batch_id}")), batch_id
            )

    return for_each_batch(df, aggregate_batch, checkpoint, interval)
