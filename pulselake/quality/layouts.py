"""Header audits for uploaded exports: normalized column names and schema drift."""

from pyspark.sql import DataFrame

from pulselake.functions.headers import normalize_header_expr
from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.operators.exports import REQUIRED_HEADERS, latest_versions, open_files


def _with_header(files_df: DataFrame) -> DataFrame:
    return open_files(files_df).filter("header IS NOT NULL").drop("lines")


def header_names(files_df: DataFrame) -> DataFrame:
    """Return each header's normalized name, how many versions use it, and in how many that name collides.

    Most versions share a layout, so layouts are counted first and each is exploded only once.
    """
    layouts_df = (
        _with_header(files_df)
        .groupBy("dataset", "header")
        .agg(*aliased_columns(layout="min(version_id)", uses="count(*)"))
    )
    cells_df = layouts_df.selectExpr(
        "dataset", "layout", "uses", "explode(header) AS cell"
    )
    names_df = cells_df.groupBy(
        "dataset",
        "layout",
        "uses",
        *aliased_columns(cleaned_name=normalize_header_expr("cell")),
    ).agg(*aliased_columns(headers="collect_set(cell)", collides="count(*) > 1"))
    return (
        with_columns(names_df, header="explode(headers)")
        .groupBy("dataset", "header", "cleaned_name")
        .agg(
            *aliased_columns(
                versions="sum(uses)", colliding_versions="sum(if(collides, uses, 0))"
            )
        )
    )


def layout_drift(files_df: DataFrame) -> DataFrame:
    """Return exports whose header differs from the account's previous export, with the added and removed columns.

    Each window partition has one row per export date, so its size is bounded by the number of days.
    """
    window = "OVER (PARTITION BY account_id, dataset ORDER BY export_date)"
    with_previous_df = with_columns(
        latest_versions(_with_header(files_df)),
        previous_date=f"lag(export_date) {window}",
        previous=f"lag(header) {window}",
    )
    return with_previous_df.filter("header <> previous").select(
        *("account_id", "dataset", "export_date", "previous_date"),
        *aliased_columns(
            added="array_join(sort_array(array_except(header, previous)), '|')",
            removed="array_join(sort_array(array_except(previous, header)), '|')",
            breaking=f"arrays_overlap(array_except(previous, header), {REQUIRED_HEADERS})",
        ),
    )
