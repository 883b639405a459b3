"""Identify exports among uploaded files, validate them and select their latest versions.

``files`` always has the schema of the ``export_files`` table. Each file is validated within its own row,
so validation needs no shuffle and a malformed file can't affect another.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from pulselake.datasets import DATASETS, Dataset
from pulselake.functions.cells import is_missing, split_cells, split_lines
from pulselake.functions.sql import (
    with_columns_evaluated_once,
    literal,
    string_literals,
    regex_full_match,
    aliased_columns,
    with_columns,
)
from pulselake.functions.times import parse_event_time

VERDICT_SCHEMA = (
    "version_id bigint, account_id bigint, file_name string, arrived_at timestamp_ntz, dataset string, "
    "export_date date, status string, missing_headers string, data_lines bigint, first_bad_line bigint"
)

_DATE_GROUPS = {"y": r"((?!0000)\d{4})", "m": r"(\d\d)", "d": r"(\d\d)"}


def _name_pattern(dataset: Dataset) -> str:
    """Convert the file template to a regex that captures the first date and requires the second to equal it."""
    pattern = re.escape(dataset.file_template)
    for group_number, (date_part, group) in enumerate(_DATE_GROUPS.items(), start=1):
        placeholder = re.escape(f"{{{date_part}}}")
        pattern = pattern.replace(placeholder, group, 1).replace(
            placeholder, rf"\{group_number}"
        )
    return pattern


def _name_prefix(dataset: Dataset) -> str:
    return dataset.file_template.partition("{")[0]


def _case_by_dataset(build_expr: Callable[[Dataset], str]) -> str:
    """Build a CASE expression with one branch per ``dataset``; null for other files."""
    branches = " ".join(
        f"WHEN {literal(dataset.name)} THEN {build_expr(dataset)}"
        for dataset in DATASETS
    )
    return f"CASE dataset {branches} END"


# The headers that the row's dataset requires, in code-point order.
REQUIRED_HEADERS = _case_by_dataset(
    lambda dataset: f"array({string_literals(sorted(dataset.headers))})"
)


def identify_exports(df: DataFrame) -> DataFrame:
    """Add ``dataset`` and ``export_date`` parsed from ``file_name``; 'other' and null for non-export files."""
    date_branches, dataset_branches = [], []
    for dataset in DATASETS:
        pattern = _name_pattern(dataset)
        iso_date = f"regexp_replace(file_name, {literal(pattern)}, '$1-$2-$3')"
        date_branches.append(
            f"WHEN {regex_full_match('file_name', pattern)} THEN {iso_date}"
        )
        dataset_branches.append(
            f"WHEN startswith(file_name, {literal(_name_prefix(dataset))}) THEN '{dataset.name}'"
        )
    dated_df = with_columns_evaluated_once(
        df, export_date=f"try_cast(CASE {' '.join(date_branches)} END AS date)"
    )
    return with_columns(
        dated_df,
        dataset=f"CASE WHEN export_date IS NULL THEN 'other' {' '.join(dataset_branches)} END",
    )


def filter_by_name_prefix(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Filter to candidate exports of ``dataset`` by file name prefix, which allows predicate pushdown."""
    return files.filter(f"startswith(file_name, {literal(_name_prefix(dataset))})")


def open_files(files: DataFrame) -> DataFrame:
    """Identify each file and parse it into ``header`` cells and data ``lines``.

    ``header`` is null for a file without lines; both are null for a file that isn't an export.
    """
    split_df = with_columns(
        identify_exports(files),
        all_lines=f"if(dataset = 'other', NULL, {split_lines('content')})",
    )
    parsed_df = with_columns_evaluated_once(
        split_df,
        header=split_cells("get(all_lines, 0)"),
        lines="slice(all_lines, 2, array_size(all_lines))",
    )
    return parsed_df.drop("content", "all_lines")


def inspect_files(files: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse each file and add its validation ``status`` and diagnostic columns.

    The status is the first match among 'ignored' (not an export), 'no_account', 'empty' (no header),
    'missing_columns', 'bad_time' and 'ok'. The diagnostics are ``absent`` (missing required headers),
    ``first_bad_line`` (0 if none) and ``has_times`` (whether any timestamp is parseable).
    """
    time_position = f"int(array_position(header, {_case_by_dataset(lambda dataset: literal(dataset.time.header))})) - 1"
    time_cells = (
        f"transform(lines, line -> get({split_cells('line')}, {time_position}))"
    )
    return _with_status(open_files(files), time_cells, time_format)


def _with_status(
    parsed_df: DataFrame, time_cells: str, time_format: str | None = None
) -> DataFrame:
    is_parseable = f"if({is_missing('cell')}, NULL, {parse_event_time('cell', time_format)} IS NOT NULL)"
    checked_df = with_columns(
        parsed_df, readable=f"transform({time_cells}, cell -> {is_parseable})"
    )
    diagnostics_df = with_columns_evaluated_once(
        checked_df,
        absent=f"array_except({REQUIRED_HEADERS}, header)",
        first_bad_line="array_position(readable, false)",
        has_times="array_position(readable, true) > 0",
    )
    return with_columns(
        diagnostics_df.drop("readable"),
        status="""CASE WHEN dataset = 'other' THEN 'ignored'
                       WHEN account_id IS NULL THEN 'no_account'
                       WHEN header IS NULL THEN 'empty'
                       WHEN size(absent) > 0 THEN 'missing_columns'
                       WHEN first_bad_line > 0 THEN 'bad_time'
                       ELSE 'ok' END""",
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return one summary row per file, with its validation status and failure details (``VERDICT_SCHEMA``)."""
    return _select_verdicts(inspect_files(files))


def header_positions(dataset: Dataset) -> str:
    """Build an array expression of each required header's zero-based index in ``header``; -1 if missing."""
    positions = (
        f"int(array_position(header, {literal(header)})) - 1"
        for header in dataset.headers
    )
    return f"array({', '.join(positions)})"


def validate_and_extract_cells(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Validate each export of ``dataset`` and, if it is well-formed, extract the required ``cells`` from its lines.

    Header positions are resolved once per file, and each line is split once for both validation and extraction.
    """
    struct_fields = ", ".join(
        f"get(line, positions[{index}]) AS {field.name}"
        for index, field in enumerate(dataset.fields)
    )
    parsed_df = open_files(filter_by_name_prefix(files, dataset)).filter(
        "dataset <> 'other'"
    )
    cells_df = with_columns_evaluated_once(
        with_columns_evaluated_once(parsed_df, positions=header_positions(dataset)),
        cells=f"transform(lines, text -> transform(array({split_cells('text')}), line -> struct({struct_fields}))[0])",
    )
    validated_df = _with_status(cells_df, f"cells.{dataset.time.name}")
    return _select_verdicts(validated_df, cells="if(status = 'ok', cells, NULL)")


def _select_verdicts(validated_df: DataFrame, **extra_columns: str) -> DataFrame:
    return validated_df.select(
        *(
            "version_id",
            "account_id",
            "file_name",
            "arrived_at",
            "dataset",
            "export_date",
            "status",
        ),
        *aliased_columns(
            missing_headers="if(status = 'missing_columns', array_join(absent, '|'), NULL)",
            data_lines="bigint(array_size(lines))",
            first_bad_line="if(status = 'bad_time', first_bad_line, NULL)",
            **extra_columns,
        ),
    )


def filter_well_formed(versions: DataFrame) -> DataFrame:
    """Filter to file versions that passed validation."""
    return versions.filter("status = 'ok'")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version per account and file name.

    Spark applies the window group limit in every task before the shuffle, so a repeatedly uploaded
    file shuffles only one row per task.
    """
    window_spec = (
        "PARTITION BY account_id, file_name ORDER BY arrived_at DESC, version_id DESC"
    )
    return (
        with_columns(versions, age=f"row_number() OVER ({window_spec})")
        .filter("age = 1")
        .drop("age")
    )


def current_exports(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest well-formed version of each export of ``dataset``, parsed into header and lines."""
    return latest_versions(
        filter_well_formed(inspect_files(filter_by_name_prefix(files, dataset)))
    )
