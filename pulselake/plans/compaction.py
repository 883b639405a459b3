"""Compact the small files produced by appends."""

import math
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.datasets import DATE_PARTITION_COLUMNS, EXPORT_KEY, HEALTH
from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.plans.lake import Lake
from pulselake.sources.partitioned import Partition, PartitionedTable
from pulselake.sources.workspace import materialize

DEFAULT_FILE_BYTES = 256 * 2**20

# Adjacent rows are shuffled together in runs of this length to preserve their compression ratio.
_ROWS_PER_RUN = 256


def _read_with_file_metadata(table: PartitionedTable) -> DataFrame:
    """Read the table, adding each row's source file name (``file``) and file size (``bytes``)."""
    if not table.partitions():
        return with_columns(table.read(), file="''", bytes="0L")
    return with_columns(
        table.read(), file="_metadata.file_name", bytes="_metadata.file_size"
    )


def file_inventory(table: PartitionedTable) -> DataFrame:
    """Count the ``files``, ``bytes`` and ``rows`` in each partition without reading any data columns."""
    file_stats = (
        _read_with_file_metadata(table)
        .groupBy(*table.partition_by, "file", "bytes")
        .agg(*aliased_columns(rows="count(*)"))
    )
    return file_stats.groupBy(*table.partition_by).agg(
        *aliased_columns(files="count(*)", bytes="sum(bytes)", rows="sum(rows)")
    )


def compact(
    table: PartitionedTable, target_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Rewrite partitions that have more files than their size requires, and return the pre-compaction inventory.

    The data is unchanged. Row counts are verified before any file is replaced, and an interruption at
    any point neither loses nor duplicates rows.
    """
    if target_bytes <= 0:
        raise ValueError("the target file size must be positive")
    table.recover()
    inventory = materialize(file_inventory(table), "inventory")
    row_counts, file_counts = {}, {}
    for *partition, file_count, size_bytes, row_count in inventory.collect():
        if file_count > (target_file_count := math.ceil(size_bytes / target_bytes)):
            row_counts[tuple(partition)], file_counts[tuple(partition)] = (
                row_count,
                target_file_count,
            )
    if fragmented_partitions := set(file_counts):
        table.rewrite(
            table.read(fragmented_partitions),
            fragmented_partitions,
            before=partial(table.check_row_counts, expected=row_counts),
            layout=partial(_repartition_by_output_file, table, file_counts),
        )
    return inventory


def compact_health_zone(
    lake: Lake, target_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact the cleaned health zone, and return daily summary statistics with file counts before and after."""
    table = lake.cleaned(HEALTH)
    stats_before = compact(table, target_bytes).selectExpr(
        *DATE_PARTITION_COLUMNS, "files AS files_before"
    )
    by_export_and_file = _read_with_file_metadata(table).groupBy(
        *DATE_PARTITION_COLUMNS, *EXPORT_KEY, "file"
    )
    totals = by_export_and_file.agg(
        *aliased_columns(rows="count(*)", kj="sum(active_energy_kj)")
    )
    metric_exprs = {
        "row_count": "sum(rows)",
        "accounts": "count(DISTINCT account_id)",
        "export_dates": "count(DISTINCT export_date)",
        "active_kj": "sum(kj)",
    }
    stats_after = totals.groupBy(*DATE_PARTITION_COLUMNS).agg(
        *aliased_columns(**metric_exprs, files_after="count(DISTINCT file)")
    )
    return stats_after.join(stats_before, list(DATE_PARTITION_COLUMNS)).select(
        *DATE_PARTITION_COLUMNS, *metric_exprs, "files_before", "files_after"
    )


def _repartition_by_output_file(
    table: PartitionedTable, file_counts: dict[Partition, int], rows: DataFrame
) -> DataFrame:
    """Distribute each table partition's rows evenly over a dedicated range of tasks, one per output file.

    The assignment depends on a row's position in the staged files, so it is deterministic across task retries.
    """
    partition_key = f"struct({', '.join(table.partition_by)})"
    task_counts = list(file_counts.values())
    partition_values = {
        name: pa.array(column, pa.int32())
        for name, column in zip(table.partition_by, zip(*file_counts))
    }
    partition_tasks = table.spark.createDataFrame(
        pa.table(
            partition_values
            | {"_tasks": task_counts, "_end": list(accumulate(task_counts))}
        )
    )
    # Safe to broadcast: there is only one row per date partition.
    task_ranges = F.broadcast(
        partition_tasks.selectExpr(f"{partition_key} AS _key", "_tasks", "_end")
    )
    run_hash = f"hash(_metadata.file_name, _metadata.row_index div {_ROWS_PER_RUN})"
    with_task_ranges = with_columns(rows, _key=partition_key, _run=run_hash).join(
        task_ranges, "_key"
    )
    return with_task_ranges.repartitionById(
        sum(task_counts), F.expr("int(_end - 1 - pmod(_run, _tasks))")
    ).select(rows.columns)
