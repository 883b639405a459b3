"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "export_files",
    "health_readings",
    "workout_sessions",
    "stream_records",
    "object_events",
    "erasure_requests",
)
TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def _sorted(table: pa.Table) -> pa.Table:
    """Sort rows in an order that is insensitive to small floating-point differences."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        column.cast(pa.float32())
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_columns + rounded_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _values_match(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> pa.ChunkedArray:
    if pa.types.is_floating(actual.type):
        max_error = pc.multiply(pc.add(pc.abs(expected), 1), TOLERANCE)
        matches = pc.less_equal(pc.abs(pc.subtract(actual, expected)), max_error)
    else:
        matches = pc.equal(actual, expected)
    return pc.coalesce(matches, pc.and_(actual.is_null(), expected.is_null()))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, allowing for floating-point summation error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    actual_columns, expected_columns = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"columns {actual_columns} instead of {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sorted(actual), _sorted(expected)
    for name in actual.column_names:
        mismatch_index = pc.index(
            _values_match(actual[name], expected[name]), False
        ).as_py()
        assert (
            mismatch_index == -1
        ), f"{name}: {actual.slice(mismatch_index, 1).to_pylist()} instead of {expected.slice(mismatch_index, 1).to_pylist()}"
