"""Register partitioned datasets as external catalog tables so they can be queried by name in SQL."""

from collections.abc import Set
from uuid import uuid4

from pulselake.functions.sql import literal, quoted
from pulselake.sources.partitioned import Partition, PartitionedTable


def new_database_name() -> str:
    """Generate a unique database name for a run."""
    return f"pulselake_{uuid4().hex}"


def register_table(
    table: PartitionedTable,
    database: str,
    name: str,
    changed_partitions: Set[Partition] | None = None,
) -> str:
    """Register ``table`` and its existing partitions as ``database.name`` and return the qualified name.

    The first call infers the schema from the data files, or uses the declared schema if there are none.
    Later calls only add new partitions. If ``changed_partitions`` is given, they skip listing all others.
    A new database gets its own directory next to the table's, so dropping it never deletes the table data.
    """
    spark = table.spark
    full_name = f"{quoted(database)}.{quoted(name)}"
    parent_dir = table.path.rpartition("/")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(f'{parent_dir}/_{database}')}"
    )
    if spark.catalog.tableExists(full_name):
        _require_location(table, full_name)
        if changed_partitions is not None:
            _add_partitions(table, full_name, changed_partitions)
            return full_name
    elif table.partitions():
        spark.sql(
            f"CREATE TABLE {full_name} USING parquet LOCATION {literal(table.path)}"
        )
    else:
        spark.sql(
            f"CREATE TABLE {full_name} ({table.schema}) USING parquet "
            f"PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION {literal(table.path)}"
        )
    if table.exists():
        spark.catalog.recoverPartitions(full_name)
    return full_name


def _add_partitions(
    table: PartitionedTable, full_name: str, partitions: Set[Partition]
) -> None:
    partition_specs = (
        dict(zip(table.partition_by, partition))
        for partition in partitions
        if None not in partition
    )
    existing_specs = [
        ", ".join(f"{column} = {spec[column]}" for column in spec)
        for spec in partition_specs
        if table.partitions(**spec)
    ]
    if existing_specs:
        table.spark.sql(
            f"ALTER TABLE {full_name} ADD IF NOT EXISTS {' '.join(f'PARTITION ({spec})' for spec in existing_specs)}"
        )
    table.spark.catalog.refreshTable(full_name)


def _require_location(table: PartitionedTable, full_name: str) -> None:
    metadata_df = table.spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}")
    location = metadata_df.filter("col_name = 'Location'").first().data_type
    if location.replace(":///", ":/") != table.path:
        raise ValueError(
            f"table {full_name} already exists at {location}, not at {table.path}"
        )
