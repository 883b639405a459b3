"""Builders for small input tables. All generated rows are synthetic test data."""

import datetime as dt
import json
import os
import time
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pulselake.datasets import HEALTH, Dataset
from pulselake.sources.tables import (
    ERASURE_REQUESTS,
    EXPORT_FILES,
    HEALTH_READINGS,
    OBJECT_EVENTS,
    STREAM_RECORDS,
    WORKOUT_SESSIONS,
    InputTable,
)

INPUT_TABLES = (
    EXPORT_FILES,
    HEALTH_READINGS,
    WORKOUT_SESSIONS,
    STREAM_RECORDS,
    OBJECT_EVENTS,
    ERASURE_REQUESTS,
)
DAY = dt.date(2025, 1, 30)


def parse_timestamp(text: str | None) -> dt.datetime | None:
    return text and dt.datetime.fromisoformat(text)


def make_reading(
    date: str | None,
    account_id: int = 1,
    export_date: dt.date = DAY,
    **measures: float | None,
) -> dict:
    return {
        "account_id": account_id,
        "export_date": export_date,
        "date": parse_timestamp(date),
        **measures,
    }


def make_workout_session(
    start: str | None,
    duration: str | None = "00:30:00",
    workout_type: str | None = "Run",
    **overrides: object,
) -> dict:
    row = {
        "account_id": 1,
        "export_date": DAY,
        "workout_type": workout_type,
        "start": parse_timestamp(start),
        "duration": duration,
    }
    return row | overrides


def make_upload(
    version_id: int,
    *lines: str,
    dataset: Dataset = HEALTH,
    export_date: dt.date = DAY,
    **overrides: object,
) -> dict:
    """Build a file version with the required headers in schema order. Arrival time increases with ``version_id``."""
    return {
        "version_id": version_id,
        "account_id": 1,
        "file_name": dataset.file_name(export_date),
        "arrived_at": dt.datetime(2025, 2, 1) + dt.timedelta(minutes=version_id),
        "content": "\n".join([",".join(dataset.headers), *lines]),
    } | overrides


def make_record(
    record_id: int,
    value: str | dict | None,
    account_id: int = 1,
    arrived_at: str = "2025-02-01",
) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "record_id": record_id,
        "account_id": account_id,
        "arrived_at": parse_timestamp(arrived_at),
        "value": payload,
    }


def _to_arrow_table(table: InputTable, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.schema)))


def make_df(spark: SparkSession, table: InputTable, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def table(spark: SparkSession, column_names: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the space-separated ``column_names``, inferred types and TIMESTAMP_NTZ timestamps."""
    arrow_table = pa.table(dict(zip(column_names.split(), zip(*rows))))
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_part(
    data_dir: Path, table: InputTable, rows: list[dict], days_old: int = 0
) -> None:
    """Append a Parquet file to the table. Set ``days_old`` to simulate a restore that preserves modification times."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), file := table_dir / f"{uuid4().hex}.parquet"
    )
    os.utime(file, (time.time(), time.time() - days_old * 86_400))


def values(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the given expressions (all columns by default) as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in df.selectExpr(*expressions or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(path: str) -> set[str]:
    """Return the paths of a table's Parquet data files, relative to the table directory."""
    root = Path(path.removeprefix("file:"))
    return {str(file.relative_to(root)) for file in root.glob("[!_.]*/**/*.parquet")}
