"""An index from export dates to a cleaned dataset's day partitions, used for partition pruning in merges."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame

from pulselake.datasets import DATE_PARTITION_COLUMNS
from pulselake.functions.sql import with_columns
from pulselake.sources.partitioned import PartitionedTable
from pulselake.sources.storage import Storage


class ExportIndex:
    """An append-only index, written ahead of the data so that a crash can't leave a partition unindexed."""

    def __init__(self, cleaned: PartitionedTable, path: str) -> None:
        columns = "export_date date, year int, month int, day int"
        self._entries = PartitionedTable(
            cleaned.spark, path, columns, ("export_year", "export_month")
        )
        self._cleaned = cleaned
        self._storage = Storage(cleaned.spark, path)
        self._marker = f"{path}/_complete"

    def build(self) -> None:
        """Build the index from a full scan of the dataset, unless it is already built."""
        if not self._storage.exists(self._marker):
            self._add(self._cleaned.read())
            self._storage.write_text(self._marker)

    def note(self, rows: DataFrame) -> None:
        """Index new ``rows``. Call this before writing them. It is a no-op until the index is built."""
        if self._storage.exists(self._marker):
            self._add(rows)

    def rows_of(self, export_dates: Collection[dt.date]) -> DataFrame:
        """Read the rows with these export dates from every day partition that contains them."""
        predicate = (
            "export_date IN (NULL"
            + "".join(f", DATE '{date}'" for date in export_dates)
            + ")"
        )
        partitions = None
        if self._storage.exists(self._marker):
            months = {(date.year, date.month) for date in export_dates}
            partitions = self._cleaned.partitions_of(
                self._entries.read(months).filter(predicate)
            )
        return self._cleaned.read(partitions).filter(predicate)

    def _add(self, rows: DataFrame) -> None:
        entries = rows.select("export_date", *DATE_PARTITION_COLUMNS).distinct()
        self._entries.append(
            with_columns(
                entries,
                export_year="year(export_date)",
                export_month="month(export_date)",
            )
        )
