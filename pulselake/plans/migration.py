"""Migrate a zone whose files have individually inferred column types to a single declared schema."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from pulselake.datasets import Dataset
from pulselake.functions.sql import aliased_columns, union_all, with_columns
from pulselake.operators.cleaning import add_date_parts
from pulselake.plans.lake import Lake
from pulselake.session import default_settings
from pulselake.sources.partitioned import PartitionedTable

# Spark has no nanosecond timestamp type, but can read such values as longs.
_READ_NANOSECONDS = {"spark.sql.legacy.parquet.nanosAsLong": "true"}
_GLOB_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\*?[]{}"})


def _group_files_by_schema(
    spark: SparkSession, uris: Sequence[str], columns: Sequence[str]
) -> dict[str, list[str]]:
    """Group Parquet files by the stored types of ``columns``. Tasks read only the footers."""

    def read_file_schema(uri: str) -> str:
        file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
        footer, types = pq.read_metadata(path, filesystem=file_system).schema, {}
        for field in footer.to_arrow_schema():
            if field.name in columns and not pa.types.is_null(field.type):
                in_nanoseconds = (
                    pa.types.is_timestamp(field.type) and field.type.unit == "ns"
                )
                types[field.name] = (
                    "bigint"
                    if in_nanoseconds
                    else from_arrow_type(field.type, True).simpleString()
                )
        types |= {
            leaf.name: "timestamp"
            for leaf in footer
            if leaf.name in types and leaf.physical_type == "INT96"
        }
        return f"struct<{', '.join(f'{name}: {types[name]}' for name in columns if name in types)}>"

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "stored",
                pa.array(map(read_file_schema, batch["uri"].to_pylist()), pa.string()),
            )

    files_df = spark.createDataFrame(pa.table({"uri": uris}))
    paths_by_schema = defaultdict(list)
    for uri, file_schema in files_df.mapInArrow(
        read_footers, "uri string, stored string"
    ).collect():
        paths_by_schema[file_schema].append(unquote(uri).translate(_GLOB_ESCAPES))
    return paths_by_schema


def _lossless_cast(field: StructField, source_type: str | None) -> str:
    """Return SQL that casts a column to its declared type. A lossy cast fails the job and reports the file path."""
    name = field.name
    target_type = field.dataType.simpleString()
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if source_type == target_type:
        return name
    if target_type == "timestamp_ntz" and source_type in ("bigint", "timestamp"):
        micros = (
            f"{name} DIV 1000" if source_type == "bigint" else f"unix_micros({name})"
        )
        is_lossless = f"{name} % 1000 = 0" if source_type == "bigint" else "true"
        cast_expr = (
            f"TIMESTAMP_NTZ '1970-01-01' + ({micros}) * INTERVAL '0.000001' SECOND"
        )
    else:
        cast_expr = f"try_cast({name} AS {target_type})"
        is_lossless = (
            f"{cast_expr} IS NOT NULL"
            if source_type == "string"
            else f"try_cast({cast_expr} AS {source_type}) <=> {name}"
        )
    error_expr = f"raise_error(concat(_metadata.file_path, ' has a value of {name} that is no {target_type}'))"
    return f"if({name} IS NULL OR {is_lossless}, {cast_expr}, {error_expr})"


def _read_mixed_schemas(
    spark: SparkSession, uris: Sequence[str], schema: str
) -> DataFrame:
    """Read Parquet files as ``schema``, with one scan per distinct file schema. Missing columns are null."""
    target_schema = StructType.fromDDL(schema)
    dfs = []
    for file_schema, paths in _group_files_by_schema(
        spark, uris, target_schema.names
    ).items():
        df = spark.read.schema(StructType.fromDDL(file_schema)).parquet(*paths)
        source_types = dict(df.dtypes)
        cast_exprs = {
            field.name: _lossless_cast(field, source_types.get(field.name))
            for field in target_schema
        }
        dfs.append(df.select(*aliased_columns(**cast_exprs)))
    return union_all(dfs)


def migrate_zone(
    lake: Lake, dataset: Dataset, legacy_root: str, account_id: int | None = None
) -> None:
    """Copy a day-partitioned, mixed-schema zone into the lake's cleaned zone, provided daily row counts match.

    The legacy zone is not modified. Matching cleaned partitions are overwritten, so reruns are idempotent.
    A single-user zone has no export keys: pass ``account_id`` to fill them with that account and each row's date.
    """
    legacy = PartitionedTable(lake.spark, legacy_root, dataset.schema)
    target = lake.cleaned(dataset)
    if legacy.path == target.path:
        raise ValueError("a zone can't be migrated onto itself")
    # Counting reads no columns, so Spark's built-in reader works despite the mixed types.
    legacy_df = legacy.read()
    if not (expected_counts := legacy.row_counts(legacy_df)):
        return
    with default_settings(lake.spark, _READ_NANOSECONDS):
        df = _read_mixed_schemas(lake.spark, legacy_df.inputFiles(), dataset.schema)
        if account_id is not None:
            df = with_columns(
                df,
                account_id=f"coalesce(account_id, {account_id})",
                export_date=f"coalesce(export_date, date({dataset.time.name}))",
            )

        def validate_and_index(staged_df: DataFrame) -> None:
            target.check_row_counts(staged_df, expected_counts)
            lake.export_index(dataset).note(staged_df)

        target.recover()
        target.rewrite(
            add_date_parts(df, dataset.time.name),
            set(expected_counts),
            before=validate_and_index,
        )
