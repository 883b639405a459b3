"""Clean parsed exports: select the required columns, normalise their names, cast types and add date parts.

None of these steps requires a shuffle.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulselake.datasets import EXPORT_KEY, Dataset, Field, FieldType
from pulselake.functions.cells import (
    parse_number,
    parse_text,
    split_cells,
    exact_bigint_or_null,
)
from pulselake.functions.headers import normalize_header
from pulselake.functions.sql import (
    with_columns_evaluated_once,
    aliased_columns,
    quoted,
    with_columns,
)
from pulselake.functions.times import date_parts, parse_event_time
from pulselake.operators.exports import header_positions


def data_lines(exports: DataFrame) -> DataFrame:
    """Explode parsed exports into one row per data line, with its ``line_no``, raw ``line`` and ``cells``."""
    lines_df = exports.selectExpr("*", "posexplode(lines) AS (line_no, line)").drop(
        "lines"
    )
    return with_columns(lines_df, line_no="line_no + 1L", cells=split_cells("line"))


def extract_required_cells(
    exports: DataFrame, dataset: Dataset, keep: Sequence[str] = EXPORT_KEY
) -> DataFrame:
    """Return one row per data line, with the ``keep`` columns and a string column for each required header.

    Cell positions are resolved from each file's own header, so column order may differ between files.
    """
    lines_df = data_lines(
        with_columns_evaluated_once(exports, positions=header_positions(dataset))
    )
    cell_exprs = {
        header: f"get(cells, positions[{index}])"
        for index, header in enumerate(dataset.headers)
    }
    return lines_df.select(*keep, *aliased_columns(**cell_exprs))


def select_required_columns(
    raw_df: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and the dataset's columns in declared order. Raise if a required column is missing."""
    if missing_headers := [
        header for header in dataset.headers if header not in raw_df.columns
    ]:
        raise ValueError(f"{dataset.name} export lacks the columns {missing_headers}")
    return raw_df.selectExpr(*map(quoted, [*keep, *dataset.headers]))


def normalize_headers(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalise all column names except those in ``keep``. Raise if the resulting names collide."""
    names = [
        header if header in keep else normalize_header(header)
        for header in raw_df.columns
    ]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"headers collide in the column names {duplicates}")
    return raw_df.toDF(*names)


def parse_cell(field: Field, cell: str, time_format: str | None = None) -> str:
    """Build an expression that parses ``cell`` as the field's declared type; null if missing or unparseable."""
    match field.kind:
        case FieldType.TIME:
            return parse_event_time(cell, time_format)
        case FieldType.NUMBER:
            return parse_number(cell)
        case FieldType.WHOLE_NUMBER:
            return exact_bigint_or_null(parse_number(cell))
        case FieldType.TEXT | FieldType.DURATION:
            return parse_text(cell)


def add_date_parts(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` derived from ``time_col``; null if the timestamp is null."""
    return with_columns(df, **date_parts(time_col))


def clean_rows(
    raw_df: DataFrame,
    dataset: Dataset,
    keep: Sequence[str] = (),
    time_format: str | None = None,
) -> DataFrame:
    """Clean a DataFrame of string columns named by their raw headers, regardless of its source."""
    normalized_df = normalize_headers(
        select_required_columns(raw_df, dataset, keep), keep
    )
    parse_exprs = {
        field.name: parse_cell(field, field.name, time_format)
        for field in dataset.fields
    }
    return add_date_parts(
        normalized_df.select(*keep, *aliased_columns(**parse_exprs)), dataset.time.name
    )


def clean_exports(
    exports: DataFrame,
    dataset: Dataset,
    keep: Sequence[str] = EXPORT_KEY,
    time_format: str | None = None,
) -> DataFrame:
    """Return one cleaned row per data line in the parsed exports of ``dataset``."""
    return clean_rows(
        extract_required_cells(exports, dataset, keep), dataset, keep, time_format
    )


def clean_cells(versions: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one cleaned row per data line in the output of ``validate_and_extract_cells``."""
    lines_df = versions.selectExpr(*EXPORT_KEY, "inline(cells)").toDF(
        *EXPORT_KEY, *dataset.headers
    )
    return clean_rows(lines_df, dataset, EXPORT_KEY)
