"""Load uploaded exports into the cleaned zone.

Every load ends by writing its validation results to the lake's upload log. The log records rejected
versions with their reasons, lets a rerun skip completed work, and prevents a late-arriving version
from overwriting a newer one.
"""

import datetime as dt
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pulselake.datasets import DATE_PARTITION_COLUMNS, EXPORT_KEY, Dataset
from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.operators.cleaning import add_date_parts, clean_cells, clean_exports
from pulselake.operators.exports import (
    identify_exports,
    inspect_files,
    validate_and_extract_cells,
    latest_versions,
    filter_by_name_prefix,
    filter_well_formed,
)
from pulselake.operators.lookup import bloom_semi_join
from pulselake.plans.lake import Lake
from pulselake.plans.publishing import recurate_days
from pulselake.sources.partitioned import Partition, PartitionedTable, as_read
from pulselake.sources.workspace import materialized

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Verdicts:
    """Validation results for a load's ``new`` versions and the previously ``logged`` versions of the same months."""

    new: DataFrame
    logged: DataFrame
    cut: DataFrame

    def winners(self) -> DataFrame:
        """Return the new versions that are the latest well-formed version of their export."""
        all_versions = with_columns(self.new, is_new="true").unionByName(
            self.logged, allowMissingColumns=True
        )
        return latest_versions(filter_well_formed(all_versions)).filter("is_new")

    def cleaned_rows(self, versions: DataFrame, dataset: Dataset) -> DataFrame:
        """Return cleaned rows for the given new ``versions``, reusing the cells extracted during validation (``cut``)."""
        return clean_cells(self.cut.join(versions, "version_id", "semi"), dataset)


@contextmanager
def _validate_and_log(
    lake: Lake, dataset: Dataset, files: DataFrame, again: bool = False
) -> Iterator[_Verdicts]:
    """Validate unlogged export versions (all versions if ``again``), and log them once the ``with`` block succeeds."""
    upload_log = lake.upload_log(dataset)
    candidates = filter_by_name_prefix(files, dataset)
    logged_versions = upload_log.read(set())
    if upload_log.partitions():
        logged_versions = upload_log.read(
            upload_log.partitions_of(
                add_date_parts(identify_exports(candidates), "export_date")
            )
        )
    pending_files = (
        candidates if again else candidates.join(logged_versions, "version_id", "anti")
    )
    with materialized(
        add_date_parts(
            validate_and_extract_cells(pending_files, dataset), "export_date"
        ).drop("day")
    ) as parsed_files:
        new_versions = parsed_files.drop("cells")
        yield _Verdicts(new_versions, logged_versions, parsed_files)
        status_counts = dict(new_versions.groupBy("status").count().collect())
        if status_counts:
            upload_log.append(
                new_versions.join(logged_versions, "version_id", "anti")
                if again
                else new_versions
            )
    if rejected_counts := {
        status: count for status, count in status_counts.items() if status != "ok"
    }:
        logger.warning(
            "rejected %s versions: %s; each is listed in %s",
            dataset.name,
            rejected_counts,
            upload_log.path,
        )


def export_dates(exports: DataFrame) -> list[dt.date]:
    """Collect the distinct export dates of the given versions or rows."""
    return [
        row.export_date for row in exports.select("export_date").distinct().collect()
    ]


def _append_cleaned(lake: Lake, dataset: Dataset, rows: DataFrame) -> None:
    lake.export_index(dataset).note(rows)
    lake.cleaned(dataset).append(rows)


def rejected_versions(lake: Lake, dataset: Dataset) -> DataFrame:
    """Return the versions that failed validation, with their missing headers or first invalid line."""
    return (
        lake.upload_log(dataset).read().filter("status <> 'ok'").drop("year", "month")
    )


def import_history(lake: Lake, dataset: Dataset, cleaned_rows: DataFrame) -> None:
    """Append externally cleaned rows to the cleaned zone, partitioned by event date."""
    _append_cleaned(
        lake,
        dataset,
        add_date_parts(cleaned_rows.selectExpr(*dataset.columns), dataset.time.name),
    )


def append_exports(lake: Lake, dataset: Dataset, files: DataFrame) -> DataFrame:
    """Append the rows of every well-formed version, and return daily row counts before and after.

    An export uploaded three times is stored three times. Logged versions are skipped, but an interruption
    between the append and the log write duplicates rows on the next run. ``merge_exports`` does not have
    this failure window.
    """
    cleaned_table = lake.cleaned(dataset)
    cleaned_table.recover()
    # This is a stable snapshot: a read lists its files eagerly, and appends don't modify existing files.
    snapshot_before = with_columns(cleaned_table.read(), is_before="true")
    with _validate_and_log(lake, dataset, files) as validation:
        _append_cleaned(lake, dataset, clean_cells(validation.cut, dataset))
    snapshots = snapshot_before.unionByName(
        with_columns(cleaned_table.read(), is_before="false")
    )
    count_before = "count_if(is_before)"
    count_after = "count_if(NOT is_before)"
    by_day = snapshots.groupBy(
        *aliased_columns(dataset=f"'{dataset.name}'"), *DATE_PARTITION_COLUMNS
    )
    return by_day.agg(
        *aliased_columns(
            rows_before=count_before,
            rows_appended=f"{count_after} - {count_before}",
            rows_after=count_after,
        )
    )


def append_latest_exports(lake: Lake, dataset: Dataset, files: DataFrame) -> None:
    """Append each export's latest well-formed version, even if an earlier call already loaded it."""
    with _validate_and_log(lake, dataset, files, again=True) as validation:
        _append_cleaned(
            lake,
            dataset,
            validation.cleaned_rows(
                latest_versions(filter_well_formed(validation.new)), dataset
            ),
        )


def merge_exports(
    lake: Lake, dataset: Dataset, files: DataFrame, *, recurate: bool = False
) -> set[Partition]:
    """Upsert each export, replacing its stored rows with those of its latest well-formed version.

    Returns the partitions with deleted or inserted rows; no others are written. With ``recurate``, the same
    partitions are rebuilt in the curated zone. The merge is idempotent and safe to rerun after an interruption.
    """

    def on_change(rows: DataFrame, partitions: set[Partition]) -> None:
        if recurate:
            recurate_days(lake, dataset, rows, partitions)

    cleaned_table = lake.cleaned(dataset)
    cleaned_table.recover()
    with _validate_and_log(lake, dataset, files) as validation:
        latest_exports = validation.winners()
        incoming_rows = validation.cleaned_rows(latest_exports, dataset)
        if cleaned_table.exists():
            return _replace_exports(
                lake, dataset, latest_exports, incoming_rows, on_change
            )
        cleaned_table.replace(incoming_rows)
        partitions = cleaned_table.partitions()
        if recurate:
            on_change(cleaned_table.read(), partitions)
        return partitions


def _replace_exports(
    lake: Lake,
    dataset: Dataset,
    exports: DataFrame,
    incoming_rows: DataFrame,
    on_change: Callable[[DataFrame, set[Partition]], None],
) -> set[Partition]:
    """Replace the stored rows of ``exports`` with ``incoming_rows``, and return the affected partitions.

    Partitions with deletes are rewritten; insert-only partitions are appended to. ``on_change`` receives the
    updated contents of both. For rewrites it runs before the commit: if it is interrupted, the old rows
    remain, so a rerun still finds the partition even if the new export version has no rows in it.
    """
    cleaned_table = lake.cleaned(dataset)
    index = lake.export_index(dataset)
    if not (dates := export_dates(exports)):
        return set()
    index.build()
    partitions_to_rewrite = cleaned_table.partitions_of(
        bloom_semi_join(index.rows_of(dates), exports, EXPORT_KEY)
    )
    with materialized(incoming_rows) as new_rows:
        index.note(new_rows)
        insert_only_partitions = (
            cleaned_table.partitions_of(new_rows) - partitions_to_rewrite
        )
        if partitions_to_rewrite:
            merged = cleaned_table.edited(
                cleaned_table.read(partitions_to_rewrite),
                exports,
                EXPORT_KEY,
                new_rows.filter(cleaned_table.is_in(partitions_to_rewrite)),
            )
            cleaned_table.rewrite(
                merged,
                partitions_to_rewrite,
                before=lambda staged: on_change(staged, partitions_to_rewrite),
                layout=as_read,
            )
        if insert_only_partitions:
            cleaned_table.append(
                new_rows.filter(cleaned_table.is_in(insert_only_partitions))
            )
            on_change(
                cleaned_table.read(insert_only_partitions), insert_only_partitions
            )
    return partitions_to_rewrite | insert_only_partitions


def recover_exports(
    lake: Lake, dataset: Dataset, files: DataFrame, time_format: str
) -> PartitionedTable:
    """Clean versions whose timestamps all match ``time_format``, load them into ``recovered/``, and return that table.

    Rows are stored outside the cleaned zone, with their version and line number, because a format such as
    day-first is only the operator's guess. Lines recovered by an earlier run are skipped.
    """
    versions = filter_well_formed(
        inspect_files(filter_by_name_prefix(files, dataset), time_format)
    ).filter("has_times")
    line_key = ("version_id", "line_no")
    table = lake.table(
        f"recovered/{dataset.cleaned_folder}",
        f"version_id bigint, line_no bigint, {dataset.schema}",
    )
    table.append_unseen(
        clean_exports(versions, dataset, (*line_key, *EXPORT_KEY), time_format),
        line_key,
    )
    return table
