"""Event-driven ingestion: convert storage notifications into load triggers, and load exports as they arrive."""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulselake.datasets import DATASETS, Dataset
from pulselake.functions.sql import union_all, with_columns
from pulselake.functions.times import time_bucket
from pulselake.operators.cleaning import add_date_parts
from pulselake.operators.events import RAW_BUCKET, upload_events
from pulselake.operators.exports import identify_exports, filter_by_name_prefix
from pulselake.plans.lake import Lake
from pulselake.plans.loading import merge_exports
from pulselake.plans.publishing import register_curated
from pulselake.sources.export_folder import read_export_folder
from pulselake.sources.partitioned import Partition, PartitionedTable, filter_by_min_max
from pulselake.sources.workspace import temporary_results
from pulselake.streaming.runner import (
    DEFAULT_INTERVAL,
    DRAIN,
    Interval,
    append_deduplicated,
    for_each_batch,
)

_TRIGGER_COLUMNS = (
    "event_id string, event_time timestamp_ntz, version_id bigint, object_key string, dataset string, "
    "export_date date, minute bigint"
)
# Duplicates of an event share the same minute, which narrows the deduplication scan.
_EVENT_KEY = ("minute", "event_id")


def load_triggers(lake: Lake) -> PartitionedTable:
    """Return the trigger table: one row per notification that requires a load, partitioned by event date."""
    return lake.table("live/triggers", _TRIGGER_COLUMNS)


def skipped_triggers(lake: Lake) -> PartitionedTable:
    """Return the table of triggers skipped because their file version is unknown or isn't an export."""
    return lake.table("live/idle_triggers", _TRIGGER_COLUMNS)


def _parse_triggers(events: DataFrame, bucket: str) -> DataFrame:
    uploads = upload_events(events, bucket).selectExpr(
        "event_id", "event_time", "version_id", "detail.object.key AS object_key"
    )
    files = with_columns(
        uploads,
        file_name="substring_index(object_key, '/', -1)",
        minute=time_bucket("event_time", 60),
    )
    return add_date_parts(identify_exports(files).drop("file_name"), "event_time")


def fire_triggers(
    lake: Lake,
    events: DataFrame,
    interval: Interval = DEFAULT_INTERVAL,
    bucket: str = RAW_BUCKET,
) -> StreamingQuery:
    """Append one trigger for each object created in ``bucket``, deduplicating redelivered events."""
    return append_deduplicated(
        _parse_triggers(events, bucket),
        load_triggers(lake),
        _EVENT_KEY,
        lake.checkpoint("triggers"),
        interval,
    )


def _make_loader(lake: Lake, database: str) -> Callable[[DataFrame, Dataset], None]:
    """Return a function that merges, curates and publishes successive batches of files.

    The first call for a dataset refreshes the whole table to recover from any interrupted run.
    Later calls register only the affected partitions.
    """
    refreshed_datasets = set()

    def load(files: DataFrame, dataset: Dataset) -> None:
        partitions = merge_exports(lake, dataset, files, recurate=True)
        register_curated(
            lake,
            database,
            (dataset,),
            partitions if dataset in refreshed_datasets else None,
        )
        refreshed_datasets.add(dataset)

    return load


def process_new_exports(
    lake: Lake,
    dataset: Dataset,
    files: DataFrame,
    database: str,
    interval: Interval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Clean, curate and publish the exports of ``dataset`` as they arrive, in any order.

    Each batch runs one merge, which rebuilds every day partition that its exports cover or previously covered.
    Each dataset has its own query, so neither waits for the other's file.
    """
    load = _make_loader(lake, database)
    checkpoint = lake.checkpoint(f"{dataset.name}_exports")
    return for_each_batch(
        filter_by_name_prefix(files, dataset),
        lambda batch, _: load(batch, dataset),
        checkpoint,
        interval,
    )


def process_announced_exports(
    lake: Lake,
    events: DataFrame,
    read_uploads: Callable[[], DataFrame],
    database: str,
    interval: Interval = DEFAULT_INTERVAL,
    bucket: str = RAW_BUCKET,
) -> StreamingQuery:
    """Load exactly the file versions referenced by ``events``. Run this instead of ``fire_triggers``.

    ``read_uploads`` returns the current files for each batch. Triggers that match no export go to ``skipped_triggers``.
    """
    load = _make_loader(lake, database)

    def on_triggers(
        _batch_id: int, triggers: DataFrame, _partitions: set[Partition]
    ) -> None:
        files = filter_by_min_max(read_uploads(), triggers, "version_id").join(
            triggers, "version_id", "semi"
        )
        lake.for_each_dataset(partial(load, files))
        exports = identify_exports(files).filter("dataset <> 'other'")
        skipped_triggers(lake).append_unseen(
            triggers.join(exports, "version_id", "anti"), _EVENT_KEY
        )

    checkpoint = lake.checkpoint("announced_exports")
    return append_deduplicated(
        _parse_triggers(events, bucket),
        load_triggers(lake),
        _EVENT_KEY,
        checkpoint,
        interval,
        on_triggers,
    )


def watch_export_folder(
    lake: Lake,
    database: str,
    account_id: int | None = None,
    interval: Interval = DEFAULT_INTERVAL,
) -> None:
    """Poll the raw folder every ``interval`` and load file versions (path, mtime, size) not in the upload log.

    Spark's file stream reads each path once, and would miss an export that is corrected in place.
    """
    load = _make_loader(lake, database)
    while True:
        known_versions = union_all(
            lake.upload_log(dataset).read().select("version_id") for dataset in DATASETS
        )
        with temporary_results(lake.spark):
            lake.for_each_dataset(
                partial(
                    load,
                    read_export_folder(
                        lake.spark, lake.raw, account_id, known=known_versions
                    ),
                )
            )
        if interval is DRAIN:
            return
        time.sleep(interval)
