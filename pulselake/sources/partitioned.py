"""Parquet datasets in Hive layout, such as ``year=2025/month=1/day=30``, and the ways to write them.

A dataset has one writer at a time. Only lists of partitions, which the calendar bounds, ever leave
the executors.
"""

import datetime as dt
import json
import secrets
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence, Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.datasets import DATE_PARTITION_COLUMNS
from pulselake.functions.sql import string_literals, union_all
from pulselake.operators.lookup import split_by_bloom_filter
from pulselake.session import default_settings
from pulselake.sources.storage import Storage
from pulselake.sources.workspace import materialized, write_table

Partition = tuple[int | None, ...]

# Distributes rows across write tasks.
Layout = Callable[[DataFrame], DataFrame]

# The folder name that Spark gives a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Days that hash to the same shuffle partition are split together, so use many partitions; empty ones cost nothing.
# This is the maximum for the bypass shuffle writer (spark.shuffle.sort.bypassMergeThreshold). Above it,
# a task would buffer all its input rows in memory instead of streaming them out.
_WRITE_SLOTS = 200

_WRITE_SETTINGS = {
    # Opening a file costs more than writing a few rows, so avoid coalescing many small days into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # A task keeps one file writer open per day, and falls back to sorting only above this many days.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


class RowCountMismatch(RuntimeError):
    """Raised when a copy's row count differs from that of its source."""


def as_read(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This layout avoids a shuffle for rows already grouped by partition."""
    return rows


def day_partition(day: dt.date) -> Partition:
    """Return the partition values for ``day`` in a table partitioned by day."""
    return (day.year, day.month, day.day)


def filter_by_min_max(
    rows: DataFrame,
    reference: DataFrame,
    column: str,
    min_column: str = "",
    max_column: str = "",
) -> DataFrame:
    """Keep rows whose ``column`` is between ``min(min_column)`` and ``max(max_column)`` of ``reference``.

    Both default to ``column``. Parquet row group skipping needs literal bounds, so they are computed
    eagerly. Skipping works for integers and dates, but never for ``timestamp_ntz``.
    """
    bounds = reference.selectExpr(
        f"string(min({min_column or column}))", f"string(max({max_column or column}))"
    ).first()
    return rows.filter(
        F.col(column).between(
            *(F.lit(bound).cast(rows.schema[column].dataType) for bound in bounds)
        )
    )


class PartitionedTable:
    """A Parquet dataset at ``path``. ``columns`` is the DDL schema of its files; partition columns are integers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partition_by: Sequence[str] = DATE_PARTITION_COLUMNS,
    ) -> None:
        self.spark = spark
        self._storage = Storage(spark, path)
        self._columns = columns
        self.path = self._storage.qualified(path)
        self.partition_by = tuple(partition_by)
        self.schema = ", ".join([columns, *(f"{name} int" for name in partition_by)])

    def exists(self) -> bool:
        """Return whether the dataset has ever been written."""
        return self._storage.exists(self.path)

    def partitions(self, **filters: int) -> set[Partition]:
        """List the partitions in storage, optionally filtered by partition column values."""
        depth = len(self.partition_by)
        partitions = set()
        for folder in self._storage.glob(
            self._folder([filters.get(name, "*") for name in self.partition_by])
        ):
            values = (
                segment.partition("=")[2] for segment in folder.split("/")[-depth:]
            )
            partitions.add(
                tuple(
                    None if value == _NULL_PARTITION_VALUE else int(value)
                    for value in values
                )
            )
        return partitions

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partitions that ``rows`` belong to."""
        return {
            tuple(row) for row in rows.select(*self.partition_by).distinct().collect()
        }

    def is_in(self, partitions: Set[Partition]) -> str:
        """Build a SQL predicate that matches rows in any of ``partitions``."""
        literals = string_literals(
            "/".join(str(part) for part in partition if part is not None)
            for partition in partitions
        )
        return (
            f"concat_ws('/', {', '.join(self.partition_by)}) IN ({literals})"
            if partitions
            else "false"
        )

    def row_counts(self, rows: DataFrame) -> dict[Partition, int]:
        """Count ``rows`` per partition."""
        return {
            tuple(row[:-1]): row[-1]
            for row in rows.groupBy(*self.partition_by).count().collect()
        }

    def check_row_counts(
        self, rows: DataFrame, expected: Mapping[Partition, int]
    ) -> None:
        """Raise ``RowCountMismatch`` unless each partition has exactly the expected number of ``rows``."""
        actual = self.row_counts(rows)
        for partition in actual.keys() | expected.keys():
            if actual.get(partition) != expected.get(partition):
                detail = f"{actual.get(partition, 0)} rows instead of {expected.get(partition, 0)}"
                raise RowCountMismatch(f"{self._folder(partition)} would hold {detail}")

    def read(self, partitions: Set[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of the others.

        A partition prefix selects all partitions under it. While an interrupted rewrite is pending,
        its partitions are read from staging, so readers never see a partially replaced partition.
        """
        if partitions is not None and not partitions:
            return self._read_folders([])
        rows = self._read_folders(
            [self.path] if partitions is None else map(self._folder, partitions)
        )
        for _, staged, pending in self._pending_rewrites():
            requested = {
                part
                for part in pending
                if any(part[: len(prefix)] == prefix for prefix in partitions or [()])
            }
            rows = rows.filter(f"NOT ({self.is_in(pending)})").unionByName(
                staged.filter(self.is_in(requested))
            )
        return rows

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition (the default layout): small partitions get one file, large ones span many tasks."""
        return rows.hint("rebalance", _WRITE_SLOTS, *self.partition_by)

    def edited(
        self,
        existing: DataFrame,
        deletes: DataFrame,
        key: Sequence[str],
        inserts: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ``existing`` rows whose ``key`` isn't in ``deletes``, plus ``inserts``, to write with ``as_read``.

        Existing rows are already grouped by partition, so only the candidates for deletion are shuffled.
        """
        unaffected, candidates = split_by_bloom_filter(existing, deletes, key)
        to_rebalance = candidates.join(deletes, list(key), "anti")
        if inserts is not None:
            to_rebalance = to_rebalance.unionByName(inserts, allowMissingColumns=True)
        return unaffected.unionByName(self.gathered(to_rebalance))

    def append(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Append ``rows`` as new files, leaving existing files unchanged."""
        self.recover()
        # With the default attempt ID, this job would also commit task output left behind by a killed job.
        self._write(
            rows,
            "append",
            {"mapreduce.job.application.attempt.id": secrets.randbits(30)},
            layout,
        )

    def append_unseen(
        self,
        rows: DataFrame,
        key: Sequence[str],
        after_append: Callable[[DataFrame, set[Partition]], None] | None = None,
    ) -> set[Partition]:
        """Append the distinct rows whose ``key`` isn't in the table, and return the partitions of all ``rows``.

        Rows with equal keys must be exact duplicates. They then share a partition, so only the partitions of
        ``rows`` are scanned, and the append is idempotent. Start ``key`` with an integer column that increases
        over time, such as a record ID or time bucket, so that Parquet statistics also skip most older files.
        ``after_append`` is called with the deduplicated input rows and their partitions after the write.
        """
        with materialized(rows.distinct(), self.spark) as incoming:
            affected_partitions = self.partitions_of(incoming)
            existing = filter_by_min_max(
                self.read(affected_partitions), incoming, key[0]
            ).join(incoming, list(key), "semi")
            self.append(incoming.join(existing, list(key), "anti").select(rows.columns))
            if after_append:
                after_append(incoming, affected_partitions)
        return affected_partitions

    def replace(
        self,
        rows: DataFrame,
        partitions: Set[Partition] = frozenset(),
        layout: Layout | None = None,
    ) -> None:
        """Overwrite each partition present in ``rows``, and truncate any of ``partitions`` that receive no rows.

        Use this only for rows that can be recomputed after a failure. For rows read from the table itself,
        use ``rewrite``.
        """
        self.recover()
        self._overwrite(rows, partitions, layout)

    def take_over(
        self, staging_path: str, partitions: Set[Partition] = frozenset()
    ) -> None:
        """Like ``replace``, for rows that the caller has just written to ``staging_path`` in this table's layout.

        Partitions that are new to the table are moved into place to avoid rewriting their rows.
        """
        staged = PartitionedTable(
            self.spark, staging_path, self._columns, self.partition_by
        )
        incoming = staged.partitions()
        if existing := {
            part
            for part in incoming | partitions
            if self._storage.exists(self._folder(part))
        }:
            self.replace(staged.read(existing), existing, as_read)
        for partition in incoming - existing:
            self._storage.move(staged._folder(partition), self._folder(partition))

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same ``key``. The key must determine the partition."""
        self.recover()
        with materialized(rows, self.spark) as updates:
            if not self.partitions():
                self.replace(updates)
                return
            affected_partitions = self.partitions_of(updates)
            unchanged = self.read(affected_partitions).join(updates, list(key), "anti")
            self.rewrite(updates.unionByName(unchanged), affected_partitions)

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Set[Partition],
        *,
        before: Callable[[DataFrame], None] | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Replace ``partitions`` with ``rows``, which may have been read from them.

        Spark deletes a partition's folder before moving the new one in, so a crash in between would
        lose data. The rows are therefore staged first. ``before`` is called with the staged rows, to
        validate them or derive other tables, and the table changes only if it succeeds. From then
        on, ``recover`` can complete an interrupted rewrite.
        """
        with self._storage.working_folder(f"{self.path}/_rewrites") as folder:
            staged = self._stage(rows, f"{folder}/rows", layout)
            if before:
                before(staged)
            self._storage.write_text(
                f"{folder}/partitions.json", json.dumps(list(partitions))
            )
            with self._storage.marker(f"{folder}/pending"):
                self._overwrite(staged, partitions, layout)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before reading rows that will be written back."""
        for folder, staged, partitions in self._pending_rewrites():
            self._overwrite(staged, partitions)
            self._storage.write_text(f"{folder}/recovered")

    def staged_leftovers(self) -> DataFrame:
        """Read the rows that interrupted rewrites left under ``_rewrites``. Later runs never remove them."""
        folders = self._storage.glob(f"{self.path}/_rewrites/*/rows")
        return union_all(
            [
                self._read_folders([]),
                *map(self.spark.read.schema(self.schema).parquet, folders),
            ]
        )

    def _stage(self, rows: DataFrame, path: str, layout: Layout | None) -> DataFrame:
        """Write ``rows`` to a new staging ``path`` and read them back.

        Rows that won't be shuffled again are staged with one partition per file. A task reads only a few dozen
        files, but mixed files could span hundreds of partitions, forcing it to sort nearly all its rows on write.
        """
        if layout is not as_read:
            return write_table(rows, path)
        PartitionedTable(self.spark, path, self._columns, self.partition_by)._write(
            rows, "error", {}, as_read
        )
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def _pending_rewrites(self) -> Iterator[tuple[str, DataFrame, set[Partition]]]:
        for marker in self._storage.glob(f"{self.path}/_rewrites/*/pending"):
            folder = marker.removesuffix("/pending")
            if not self._storage.exists(f"{folder}/recovered"):
                partitions = set(
                    map(
                        tuple,
                        json.loads(
                            self._storage.read_text(f"{folder}/partitions.json")
                        ),
                    )
                )
                yield folder, self.spark.read.schema(self.schema).parquet(
                    f"{folder}/rows"
                ), partitions

    def _read_folders(self, paths: Iterable[str]) -> DataFrame:
        folders = [folder for folder in paths if self._storage.exists(folder)]
        if not folders:
            return self.spark.sql(
                f"SELECT inline(cast(array() AS array<struct<{self.schema}>>)) LIMIT 0"
            )
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _overwrite(
        self, rows: DataFrame, partitions: Set[Partition], layout: Layout | None = None
    ) -> None:
        # Every write uses new file names, so a partition that still has an old file received no rows.
        old_files = {
            partition: next(
                self._storage.glob(f"{self._folder(partition)}/[^_.]*"), None
            )
            for partition in partitions
        }
        self._write(rows, "overwrite", {"partitionOverwriteMode": "dynamic"}, layout)
        for partition, old_file in old_files.items():
            if old_file and self._storage.exists(old_file):
                empty_df = self.read(set()).drop(*self.partition_by)
                empty_df.write.mode("overwrite").parquet(self._folder(partition))

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        options: Mapping[str, object],
        layout: Layout | None = None,
    ) -> None:
        distributed = (layout or self.gathered)(rows)
        with default_settings(rows.sparkSession, _WRITE_SETTINGS):
            distributed.write.mode(mode).options(**options).partitionBy(
                *self.partition_by
            ).parquet(self.path)

    def _folder(self, partition: Sequence[object]) -> str:
        values = (
            _NULL_PARTITION_VALUE if value is None else value for value in partition
        )
        return "/".join(
            [
                self.path,
                *(f"{name}={value}" for name, value in zip(self.partition_by, values)),
            ]
        )
