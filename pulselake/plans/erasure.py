"""Erase account data from the raw, cleaned and curated zones."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from pulselake.datasets import DATASETS, DATE_PARTITION_COLUMNS, Dataset
from pulselake.functions.sql import aliased_columns, union_all, with_columns
from pulselake.operators.cleaning import add_date_parts
from pulselake.operators.lookup import bloom_semi_join
from pulselake.plans.lake import Lake
from pulselake.plans.publishing import recurate_days, register_curated
from pulselake.plans.workflow import ACTIVE_KCAL
from pulselake.sources.partitioned import Partition, PartitionedTable, as_read
from pulselake.sources.tables import EXPORT_FILES, OBJECT_EVENTS, STREAM_RECORDS
from pulselake.sources.workspace import materialize, scratch_tables

# Maps each archived raw dataset to its source table and the timestamp column used for date partitioning.
_RAW_TABLES = {
    "files": (EXPORT_FILES, "arrived_at"),
    "records": (STREAM_RECORDS, "arrived_at"),
    "events": (OBJECT_EVENTS, "event_time"),
}


class ErasureIncomplete(RuntimeError):
    """Raised when rows of an erased account remain in storage."""


def raw_archive(lake: Lake, name: str) -> PartitionedTable:
    """Return the archive table for 'files', 'records' or 'events', partitioned by arrival date."""
    return lake.table(f"raw/{name}", _RAW_TABLES[name][0].schema)


def archive_raw_tables(lake: Lake, data_dir: str) -> None:
    """Copy the raw input tables into a new lake."""
    for name, (source, time_column) in _RAW_TABLES.items():
        raw_archive(lake, name).append(
            add_date_parts(source.read(lake.spark, data_dir), time_column)
        )


def erase(lake: Lake, requests: DataFrame, database: str) -> DataFrame:
    """Delete the accounts in ``requests`` from the raw archive, upload logs, and cleaned and curated zones.

    Returns a per-day report. Only affected partitions are rewritten, and the job is idempotent even if interrupted.
    Storage is then verified, including data left staged by interrupted jobs. Streaming tables are not covered.
    """
    with scratch_tables(lake.spark) as write_scratch:
        counts_before = write_scratch(_count_rows_by_day(lake))
        accounts = write_scratch(requests.select("account_id").distinct())
        versions = write_scratch(
            raw_archive(lake, "files")
            .read()
            .join(accounts, "account_id", "semi")
            .select("version_id")
        )
        # Erase events first: some can only be linked to an account through the files table.
        _erase_events(raw_archive(lake, "events"), accounts, versions)
        for table in (
            raw_archive(lake, "files"),
            raw_archive(lake, "records"),
            *map(lake.upload_log, DATASETS),
        ):
            _erase_rows(table, accounts)
        lake.for_each_dataset(partial(_erase_from_zones, lake, accounts))
        register_curated(lake, database)
        return materialize(
            _build_erasure_report(counts_before, _count_rows_by_day(lake)), "erasure"
        )


def _erase_events(
    table: PartitionedTable, accounts: DataFrame, versions: DataFrame
) -> None:
    def exclude_erased_events(events: DataFrame) -> DataFrame:
        with_folder = with_columns(
            events, folder="regexp_extract(detail.object.key, '^[^/]*/', 0)"
        )
        account_folders = accounts.selectExpr("concat(account_id, '/') AS folder")
        return (
            with_folder.join(account_folders, "folder", "anti")
            .join(versions, "version_id", "anti")
            .select(events.columns)
        )

    def find_affected_partitions(events: DataFrame) -> set[Partition]:
        retained_counts = table.row_counts(exclude_erased_events(events))
        return {
            partition
            for partition, count in table.row_counts(events).items()
            if retained_counts.get(partition) != count
        }

    _purge(
        table,
        find_affected_partitions,
        lambda partitions: table.rewrite(
            exclude_erased_events(table.read(partitions)), partitions
        ),
    )


def _erase_from_zones(lake: Lake, accounts: DataFrame, dataset: Dataset) -> None:
    curated_table = lake.curated(dataset)
    _erase_rows(lake.cleaned(dataset), accounts, partial(recurate_days, lake, dataset))
    if "account_id" in curated_table.read(set()).columns:
        _erase_rows(curated_table, accounts)


def _erase_rows(
    table: PartitionedTable,
    accounts: DataFrame,
    rebuild_downstream: Callable | None = None,
) -> None:
    """Delete the accounts' rows. ``rebuild_downstream`` runs before the swap, so a retry finds the same partitions."""

    def rewrite_partitions(partitions: set[Partition]) -> None:
        retained_rows = table.edited(table.read(partitions), accounts, ["account_id"])
        table.rewrite(
            retained_rows,
            partitions,
            before=rebuild_downstream and partial(rebuild_downstream, days=partitions),
            layout=as_read,
        )

    _purge(
        table,
        lambda rows: table.partitions_of(
            bloom_semi_join(rows, accounts, ["account_id"])
        ),
        rewrite_partitions,
    )


def _purge(
    table: PartitionedTable,
    find_affected_partitions: Callable[[DataFrame], set[Partition]],
    rewrite_partitions: Callable[[set[Partition]], None],
) -> None:
    """Rewrite the partitions that contain rows to erase, then verify that no such rows remain."""
    if not table.exists():
        return
    table.recover()
    if partitions := find_affected_partitions(table.read()):
        rewrite_partitions(partitions)
    if find_affected_partitions(
        table.read(partitions).unionByName(table.staged_leftovers())
    ):
        raise ErasureIncomplete(
            f"{table.path} still holds erased rows; clear what stopped jobs left in its _rewrites"
        )


def _count_rows_by_day(lake: Lake) -> DataFrame:
    tables = {name: (raw_archive(lake, name), "NULL") for name in _RAW_TABLES}
    for dataset in DATASETS:
        tables[f"cleaned_{dataset.name}"] = lake.cleaned(dataset), "NULL"
        tables[f"curated_{dataset.name}"] = lake.curated(dataset), ACTIVE_KCAL[dataset]
    rows = union_all(
        table.read().select(
            *DATE_PARTITION_COLUMNS,
            *aliased_columns(dataset=f"'{name}'", kcal=f"double({kcal_expr})"),
        )
        for name, (table, kcal_expr) in tables.items()
    )
    daily_totals = rows.groupBy("dataset", *DATE_PARTITION_COLUMNS).agg(
        *aliased_columns(rows="count(*)", kcal="sum(kcal)")
    )
    return with_columns(
        daily_totals, stored_day="nvl(string(make_date(year, month, day)), 'none')"
    )


def _build_erasure_report(
    counts_before: DataFrame, counts_after: DataFrame
) -> DataFrame:
    daily_counts = counts_before.selectExpr(
        "dataset", "stored_day", "rows AS rows_before"
    ).join(counts_after, ["dataset", "stored_day"], "left")
    cross_zone_window = "PARTITION BY substring_index(dataset, '_', -1), stored_day"
    report_columns = aliased_columns(
        rows_after="nvl(rows, 0)",
        kcal_after="kcal",
        touched=f"max(nvl(rows, 0) < rows_before) OVER ({cross_zone_window})",
    )
    return daily_counts.select("dataset", "stored_day", "rows_before", *report_columns)
