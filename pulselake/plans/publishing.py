"""Write the curated zone and publish it to the catalog."""

import datetime as dt
from collections.abc import Set
from typing import Literal

from pyspark.sql import DataFrame

from pulselake.datasets import DATASETS, HEALTH, Dataset
from pulselake.functions.sql import quoted
from pulselake.operators.curation import curate, select_days
from pulselake.plans.lake import Lake
from pulselake.sources.catalog import register_table
from pulselake.sources.partitioned import (
    Layout,
    Partition,
    PartitionedTable,
    as_read,
    day_partition,
)

WriteMode = Literal["replace", "append"]


def _partitions_in_range(
    table: PartitionedTable, first: dt.date | None, last: dt.date | None
) -> set[Partition]:
    if first and first == last:
        return table.partitions(year=first.year, month=first.month, day=first.day)
    earliest = day_partition(first or dt.date.min)
    latest = day_partition(last or dt.date.max)
    return {
        day
        for day in table.partitions()
        if None not in day and earliest <= day <= latest
    }


def curated_layout(dataset: Dataset) -> Layout | None:
    """Return the write layout for rows curated from stored partitions. Health rows stay grouped by day."""
    return as_read if dataset is HEALTH else None


def recurate_days(
    lake: Lake, dataset: Dataset, stored: DataFrame, days: Set[Partition]
) -> None:
    """Rebuild the curated ``days`` from ``stored``, which must hold all their cleaned rows (stored or staged)."""
    lake.curated(dataset).replace(
        curate(stored, dataset), days, curated_layout(dataset)
    )


def curate_days(
    lake: Lake,
    dataset: Dataset,
    first: dt.date | None = None,
    last: dt.date | None = None,
    *,
    cleaned: DataFrame | None = None,
    mode: WriteMode = "replace",
) -> None:
    """Curate the days from ``first`` to ``last`` (default: all) in one job, leaving other partitions untouched.

    Reads the lake's cleaned zone unless ``cleaned`` is provided. 'replace' overwrites whole partitions, so
    reruns are idempotent and days with no input rows are cleared; 'append' adds to the existing data.
    """
    layout = curated_layout(dataset) if cleaned is None else None
    if cleaned is None:
        source = lake.cleaned(dataset)
        source.recover()
        cleaned = source.read(
            _partitions_in_range(source, first, last) if first or last else None
        )
    curated_df = curate(select_days(cleaned, dataset, first, last), dataset)
    target = lake.curated(dataset)
    if mode == "replace":
        target.replace(curated_df, _partitions_in_range(target, first, last), layout)
    elif mode == "append":
        target.append(curated_df, layout)
    else:
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")


def register_curated(
    lake: Lake,
    database: str,
    datasets: tuple[Dataset, ...] = DATASETS,
    days: Set[Partition] | None = None,
) -> dict[Dataset, str]:
    """Create or refresh (optionally only ``days``) the curated tables in ``database``; return their qualified names."""
    return {
        dataset: register_table(lake.curated(dataset), database, dataset.table, days)
        for dataset in datasets
    }


def query_lake(lake: Lake, database: str, statement: str) -> DataFrame:
    """Run a SQL query against ``healthdata`` and ``workouts`` in a new session, using only the stored files."""
    reader = Lake(lake.spark.newSession(), lake.root)
    if missing_paths := [
        table.path for table in map(reader.curated, DATASETS) if not table.exists()
    ]:
        raise FileNotFoundError(f"nothing has been published at {missing_paths}")
    register_curated(reader, database)
    reader.spark.sql(f"USE {quoted(database)}")
    return reader.spark.sql(statement)
