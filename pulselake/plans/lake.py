"""Directory layout and table accessors for a data lake."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pulselake.datasets import DATASETS, DATE_PARTITION_COLUMNS, Dataset
from pulselake.operators.curation import CURATED_SCHEMAS
from pulselake.operators.exports import VERDICT_SCHEMA
from pulselake.sources.export_index import ExportIndex
from pulselake.sources.partitioned import PartitionedTable
from pulselake.sources.revised import (
    MergeOnReadTable,
    IncrementalAggregateTable,
    PartialAggregate,
)
from pulselake.sources.workspace import new_folder

Result = TypeVar("Result")


@dataclass(frozen=True)
class Lake:
    """A data lake with all zones under one ``root``, on any file system that Spark can write to."""

    spark: SparkSession
    root: str

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the cluster's shared working directory."""
        return cls(spark, new_folder(spark, "lake"))

    @property
    def raw(self) -> str:
        """Path of the raw zone, which holds uploads and, under ``data/`` and ``errors/``, ingestion stream output."""
        return f"{self.root}/raw"

    def cleaned(self, dataset: Dataset) -> PartitionedTable:
        """Return the cleaned table: one typed row per loaded data line, partitioned by event date."""
        return self.table(f"cleaned/{dataset.cleaned_folder}", dataset.schema)

    def export_index(self, dataset: Dataset) -> ExportIndex:
        """Return the index that locates an export's cleaned rows. Writers must update it before adding cleaned rows."""
        return ExportIndex(self.cleaned(dataset), f"{self.root}/index/{dataset.name}")

    def curated(self, dataset: Dataset) -> PartitionedTable:
        """Return the published table, partitioned by day. It can always be rebuilt from the cleaned table."""
        return self.table(f"curated/{dataset.curated_folder}", CURATED_SCHEMAS[dataset])

    def upload_log(self, dataset: Dataset) -> PartitionedTable:
        """Return the log of validation results for every processed version, partitioned by export month."""
        return self.table(f"uploads/{dataset.name}", VERDICT_SCHEMA, ("year", "month"))

    def table(
        self,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = DATE_PARTITION_COLUMNS,
    ) -> PartitionedTable:
        """Return the partitioned table at ``folder``, relative to the lake root."""
        return PartitionedTable(
            self.spark, f"{self.root}/{folder}", schema, partition_by
        )

    def revised(
        self,
        folder: str,
        schema: str,
        key_columns: Sequence[str],
        partition_by: Sequence[str] = DATE_PARTITION_COLUMNS,
    ) -> MergeOnReadTable:
        """Return a merge-on-read table for streaming upserts."""
        return MergeOnReadTable(
            self.table(folder, f"{schema}, revision bigint", partition_by), key_columns
        )

    def summed(
        self,
        folder: str,
        key_types: Mapping[str, str],
        aggregates: Mapping[str, PartialAggregate],
        finalize: Callable[[DataFrame], DataFrame] | None = None,
    ) -> IncrementalAggregateTable:
        """Return a daily aggregate table that a stream updates incrementally."""
        column_types = {
            **key_types,
            **{name: aggregate.type for name, aggregate in aggregates.items()},
            "revision": "bigint",
        }
        log_table = self.table(folder, ", ".join(map(" ".join, column_types.items())))
        return IncrementalAggregateTable(
            log_table, list(key_types), aggregates, finalize
        )

    def report(self, name: str) -> str:
        """Return the path of an unpartitioned report table."""
        return f"{self.root}/reports/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/checkpoints/{stream_name}"

    def for_each_dataset(self, job: Callable[[Dataset], Result]) -> list[Result]:
        """Run ``job`` for both datasets concurrently to use idle cores. This is safe as they share no directories."""
        with ThreadPoolExecutor(len(DATASETS)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(job), dataset)
                for dataset in DATASETS
            ]
            return [future.result() for future in futures]
