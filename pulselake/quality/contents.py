"""Cell-level profiling of uploaded exports, including values that cleaning nulls or drops."""

from pyspark.sql import DataFrame

from pulselake.datasets import DATASETS, EXPORT_KEY, Dataset, Field, FieldType
from pulselake.functions.cells import is_missing, parse_number, exact_bigint_or_null
from pulselake.functions.sql import (
    literal,
    string_literals,
    regex_full_match,
    aliased_columns,
    union_all,
    with_columns,
)
from pulselake.functions.times import duration_seconds, parse_event_time
from pulselake.operators.cleaning import (
    data_lines,
    normalize_headers,
    extract_required_cells,
)
from pulselake.operators.exports import (
    current_exports,
    inspect_files,
    filter_by_name_prefix,
    open_files,
    filter_well_formed,
)

# Column types from the narrowest to the widest.
_COLUMN_TYPES = ("empty", "integer", "float", "text")


def _cell_error(field: Field) -> str:
    """Return SQL for the error code of the field's cell, or null if it parses. Assumes the cell isn't missing."""
    cell = field.name
    number = parse_number(field.name)
    parse_exprs = {
        FieldType.TIME: {"bad_time": parse_event_time(cell)},
        FieldType.DURATION: {"bad_duration": duration_seconds(cell)},
        FieldType.NUMBER: {"bad_number": number},
        FieldType.WHOLE_NUMBER: {
            "bad_number": number,
            "not_whole": exact_bigint_or_null(number),
        },
    }[field.kind]
    return (
        "CASE "
        + " ".join(
            f"WHEN {expr} IS NULL THEN '{error}'" for error, expr in parse_exprs.items()
        )
        + " END"
    )


def find_invalid_cells(files_df: DataFrame) -> DataFrame:
    """Return required cells that are present but unparseable, across all versions with the required headers."""

    def validate_cells(dataset: Dataset) -> DataFrame:
        opened_df = open_files(filter_by_name_prefix(files_df, dataset))
        valid_header_df = opened_df.filter(
            f"array_size(array_except(array({string_literals(dataset.headers)}), header)) = 0"
        )
        line_cols = ("version_id", "line_no", "line")
        check_structs = ", ".join(
            f"struct({literal(field.header)} AS header, {_cell_error(field)} AS problem, {field.name} AS cell)"
            for field in dataset.fields
            if field.kind is not FieldType.TEXT
        )
        cells_df = normalize_headers(
            extract_required_cells(valid_header_df, dataset, line_cols), line_cols
        )
        return cells_df.selectExpr(
            "version_id", "line_no", f"inline(array({check_structs}))", "line"
        )

    return union_all(map(validate_cells, DATASETS)).filter(
        f"problem IS NOT NULL AND NOT {is_missing('cell')}"
    )


def _explode_cells(opened_df: DataFrame, **line_exprs: str) -> DataFrame:
    """Explode to one row per data line and ``column``, with its ``cell``. For duplicate headers, keep the first."""
    indexed = "transform(header, (name, position) -> struct(name AS name, position AS position))"
    deduplicated = f"filter({indexed}, each -> array_position(header, each.name) = each.position + 1)"
    columns_expr = (
        f"if(size(array_distinct(header)) = size(header), {indexed}, {deduplicated})"
    )
    lines_df = with_columns(
        data_lines(with_columns(opened_df, columns=columns_expr)), **line_exprs
    )
    return with_columns(
        lines_df.selectExpr("*", "inline(columns) AS (column, position)"),
        cell="get(cells, position)",
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Count the well-formed versions in which a reader would infer each type, per dataset and header.

    As in dataframe libraries without nullable integers, one missing value widens an integer column to float.
    """
    empty, integer, fractional, text = range(len(_COLUMN_TYPES))
    is_integer = regex_full_match("cell", r"[+-]?\d++")
    cell_type = f"""CASE WHEN {is_missing("cell")} THEN {empty}
                         WHEN {parse_number("cell")} IS NULL THEN {text}
                         WHEN {is_integer} THEN {integer}
                         ELSE {fractional} END"""
    cells_df = _explode_cells(filter_well_formed(inspect_files(files_df)))
    version_types_df = (
        cells_df.groupBy("version_id", "dataset", "column")
        .agg(
            *aliased_columns(
                widest=f"max({cell_type})", has_gap=f"any({is_missing('cell')})"
            )
        )
        .select(
            "dataset",
            *aliased_columns(
                header="column",
                type=f"if(widest = {integer} AND has_gap, {fractional}, widest)",
            ),
        )
    )
    count_exprs = {
        f"{name}_versions": f"count_if(type = {rank})"
        for rank, name in enumerate(_COLUMN_TYPES)
    }
    widest_type = f"array({string_literals(_COLUMN_TYPES)})[max(type)]"
    return version_types_df.groupBy("dataset", "header").agg(
        *aliased_columns(**count_exprs, widest_type=widest_type)
    )


def extra_metrics(files_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Unpivot the numeric values in columns that cleaning drops, from each export's latest well-formed version."""
    versions_df = current_exports(files_df, dataset)
    time_cell = (
        f"get(cells, int(array_position(header, {literal(dataset.time.header)})) - 1)"
    )
    cells_df = _explode_cells(
        versions_df, **{dataset.time.name: parse_event_time(time_cell)}
    )
    metrics_df = cells_df.filter(
        f"column NOT IN ({string_literals(dataset.headers)})"
    ).selectExpr(
        *EXPORT_KEY,
        "line_no",
        "column AS metric",
        dataset.time.name,
        f"{parse_number('cell')} AS amount",
    )
    return metrics_df.filter("amount IS NOT NULL")
