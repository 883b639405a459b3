"""Land the ingestion stream in the raw zone and monitor its volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulselake.datasets import DATE_PARTITION_COLUMNS
from pulselake.functions.sql import aliased_columns, union_all, with_columns
from pulselake.functions.times import date_parts, time_bucket
from pulselake.operators.cleaning import add_date_parts
from pulselake.operators.messages import validate_records
from pulselake.plans.lake import Lake
from pulselake.sources.partitioned import PartitionedTable, as_read, filter_by_min_max
from pulselake.sources.revised import MergeOnReadTable
from pulselake.sources.storage import Storage
from pulselake.sources.tables import STREAM_RECORDS
from pulselake.streaming.runner import DEFAULT_INTERVAL, Interval, for_each_batch

_VOLUME_WINDOW_SECONDS = 120

# These tables keep redeliveries, so the rows of a replayed batch are indistinguishable from new input.
# Partitioning by batch ID makes writes idempotent: a replay overwrites its own partitions.
_PARTITION_COLUMNS = (*DATE_PARTITION_COLUMNS, "batch")


def _route_tables(lake: Lake) -> dict[str, PartitionedTable]:
    schemas = {
        "data": STREAM_RECORDS.schema,
        "errors": f"{STREAM_RECORDS.schema}, reason string",
    }
    return {
        route: lake.table(f"raw/{route}", schema, _PARTITION_COLUMNS)
        for route, schema in schemas.items()
    }


def landed_records(lake: Lake) -> PartitionedTable:
    """Return the raw table under ``data/``, partitioned by arrival date and batch ID."""
    return _route_tables(lake)["data"]


def _start_landing_stream(
    lake: Lake, records: DataFrame, interval: Interval, check: bool
) -> StreamingQuery:
    """Start the landing query. Both ``check`` modes share a layout and checkpoint, so either can resume the other."""
    route_tables = _route_tables(lake)
    storage = Storage(lake.spark, lake.root)
    data_table, error_table = route_tables.values()
    if storage.exists(f"{data_table.path}/_spark_metadata"):
        raise ValueError(
            f"{data_table.path} belongs to a file sink, whose log would hide all further records"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_df = with_columns(batch_df, **date_parts("arrived_at"), batch=str(batch_id))
        # A replayed batch may have been routed differently on an earlier attempt.
        stale_partitions = {
            route: table.partitions(batch=batch_id)
            for route, table in route_tables.items()
        }
        if not check:
            data_table.replace(raw_df, stale_partitions["data"], as_read)
            if stale_partitions["errors"]:
                error_table.replace(
                    error_table.read(set()), stale_partitions["errors"], as_read
                )
            return
        routed_df = with_columns(
            validate_records(raw_df), route="if(reason IS NULL, 'data', 'errors')"
        )
        with storage.working_folder(f"{lake.root}/_routing") as staging_dir:
            routed_df.write.partitionBy("route", *_PARTITION_COLUMNS).parquet(
                f"{staging_dir}/rows"
            )
            for route, table in route_tables.items():
                table.take_over(
                    f"{staging_dir}/rows/route={route}", stale_partitions[route]
                )

    return for_each_batch(records, write_batch, lake.checkpoint("land"), interval)


def land_records(
    lake: Lake, records: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Write every record unchanged under ``data/``. Nothing is parsed, dropped or shuffled."""
    return _start_landing_stream(lake, records, interval, check=False)


def route_records(
    lake: Lake, records: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Route valid records to ``data/`` and invalid ones to ``errors/``. Run this instead of ``land_records``.

    Each record is parsed once and written once, by the task that read it. Nothing is cached or shuffled.
    """
    return _start_landing_stream(lake, records, interval, check=True)


def routed_records(lake: Lake) -> DataFrame:
    """Return the union of the data and error tables, with each record's ``route`` and error ``reason``."""
    records = union_all(
        with_columns(table.read(), route=f"'{route}'")
        for route, table in _route_tables(lake).items()
    )
    return records.select("record_id", "account_id", "value", "route", "reason")


def ingest_volume(lake: Lake) -> MergeOnReadTable:
    """Return the table of deliveries, distinct records, accounts and bytes per 120-second arrival window."""
    metric_columns = "deliveries bigint, records bigint, accounts bigint, total_bytes bigint, max_bytes bigint"
    return lake.revised(
        "live/ingest_volume",
        f"window_start timestamp_ntz, {metric_columns}",
        ["window_start"],
    )


def monitor_volume(
    lake: Lake, records: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Update ``ingest_volume`` from stored per-record delivery counts, keeping it exact for arbitrarily late data."""
    columns = "window_start timestamp_ntz, account_id bigint, record_id bigint, bytes bigint, deliveries bigint"
    counts_table = lake.table(
        "state/ingest_volume/tallies", f"slot bigint, {columns}", _PARTITION_COLUMNS
    )

    def update_volume(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = batch_df.groupBy(*batch_df.columns).agg(
            *aliased_columns(deliveries="count(*)", batch=str(batch_id))
        )
        counts_table.replace(add_date_parts(batch_counts, "window_start"))
        batch_partitions = counts_table.partitions(batch=batch_id)
        affected_slots = counts_table.read(batch_partitions).select("slot").distinct()
        candidate_counts = filter_by_min_max(
            counts_table.read({partition[:-1] for partition in batch_partitions}),
            affected_slots,
            "slot",
        )
        volume_df = _volume_by_window(
            candidate_counts.join(affected_slots, "slot", "semi")
        )
        ingest_volume(lake).revise(add_date_parts(volume_df, "window_start"), batch_id)

    record_sizes = records.select(
        F.window("arrived_at", f"{_VOLUME_WINDOW_SECONDS} seconds").start.alias(
            "window_start"
        ),
        "account_id",
        "record_id",
        *aliased_columns(
            slot=time_bucket("arrived_at", _VOLUME_WINDOW_SECONDS),
            bytes="bigint(coalesce(octet_length(value), 0))",
        ),
    )
    return for_each_batch(
        record_sizes, update_volume, lake.checkpoint("ingest_volume"), interval
    )


def _volume_by_window(delivery_counts: DataFrame) -> DataFrame:
    return delivery_counts.groupBy("window_start").agg(
        *aliased_columns(
            deliveries="sum(deliveries)",
            records="count(DISTINCT record_id)",
            accounts="count(DISTINCT account_id)",
            total_bytes="sum(deliveries * bytes)",
            max_bytes="max(bytes)",
        )
    )
