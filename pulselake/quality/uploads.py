"""File-level upload audits: validation results, arrival times of valid versions and diffs between re-uploads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulselake.datasets import DATASETS, EXPORT_KEY
from pulselake.functions.cells import split_lines
from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.functions.times import add_seconds, seconds_between
from pulselake.operators.exports import (
    identify_exports,
    validate_files,
    latest_versions,
    filter_well_formed,
)
from pulselake.operators.running import add_running_aggregate, add_range_buckets


def mark_versions_to_load(validation_df: DataFrame) -> DataFrame:
    """Return the ``validate_files`` results with ``to_load`` set on each export's latest well-formed version."""
    latest_valid_df = latest_versions(filter_well_formed(validation_df)).selectExpr(
        "version_id", "true AS wins"
    )
    return validation_df.join(latest_valid_df, "version_id", "left").selectExpr(
        *(
            "version_id",
            "dataset",
            "export_date",
            "status",
            "missing_headers",
            "data_lines",
            "first_bad_line",
        ),
        "wins IS NOT NULL AS to_load",
    )


def pair_readiness(files_df: DataFrame) -> DataFrame:
    """Return the state of the health and workout exports, and when both became usable, per account and date."""
    agg_exprs = {}
    for dataset in DATASETS:
        in_dataset = f"dataset = '{dataset.name}'"
        is_usable = f"{in_dataset} AND status = 'ok'"
        state = f"CASE WHEN any({is_usable}) THEN 'ok' WHEN any({in_dataset}) THEN 'rejected' ELSE 'absent' END"
        agg_exprs |= {
            f"{dataset.name}_state": state,
            f"{dataset.name}_at": f"min(if({is_usable}, arrived_at, NULL))",
        }
    pairs_df = (
        validate_files(files_df)
        .filter("status <> 'ignored'")
        .groupBy(*EXPORT_KEY)
        .agg(*aliased_columns(**agg_exprs))
    )
    ready_at = "if(health_state = 'ok' AND workouts_state = 'ok', greatest(health_at, workouts_at), NULL)"
    wait_seconds = seconds_between("least(health_at, workouts_at)", ready_at)
    return with_columns(pairs_df, ready_at=ready_at, wait_seconds=wait_seconds).drop(
        "health_at", "workouts_at"
    )


def arrival_delays(
    files_df: DataFrame, hours: Sequence[int] = (0, 3, 6, 12, 24, 72)
) -> DataFrame:
    """Count the exports available to runs starting the given ``hours`` after the end of the export date.

    Of the date's ``exports``, ``usable`` counts those with any well-formed version by then, ``final`` with their last.
    """
    usable_at = "if(status = 'ok', arrived_at, NULL)"
    by_export = (
        validate_files(files_df)
        .filter("status <> 'ignored'")
        .groupBy("dataset", *EXPORT_KEY)
    )
    exports_df = by_export.agg(
        *aliased_columns(first_at=f"min({usable_at})", final_at=f"max({usable_at})")
    )
    runs_df = with_columns(
        exports_df, hours_after_midnight=f"explode(array({', '.join(map(str, hours))}))"
    )
    run_at = add_seconds(
        "cast(export_date + 1 AS timestamp_ntz)", "hours_after_midnight * 3600"
    )
    counts_df = runs_df.groupBy("dataset", "export_date", "hours_after_midnight").agg(
        *aliased_columns(
            exports="count(*)",
            usable=f"count_if(first_at <= {run_at})",
            final=f"count_if(final_at <= {run_at})",
        )
    )
    return with_columns(counts_df, usable_share="usable / exports")


def _pair_consecutive_versions(files_df: DataFrame) -> DataFrame:
    """Pair each version of an export, except the first, with its previous version."""
    exports_df = identify_exports(files_df.drop("content")).filter("dataset <> 'other'")
    window_args = {
        "keys": ["account_id", "file_name"],
        "order": ["arrived_at", "version_id"],
    }
    with_previous_df = add_running_aggregate(
        add_range_buckets(exports_df, **window_args),
        "max",
        "struct(arrived_at, version_id)",
        **window_args,
    )
    return with_previous_df.filter("earlier IS NOT NULL").selectExpr(
        "version_id", "earlier.version_id AS previous_version_id"
    )


def version_changes(files_df: DataFrame) -> DataFrame:
    """Count the lines each re-upload kept, added and removed, ignoring order, and flag header changes.

    Versions are paired by ID without their content; only paired files are then split into lines.
    """
    pair_cols = ("version_id", "previous_version_id")
    sides_df = _pair_consecutive_versions(files_df).selectExpr(
        *pair_cols, "explode(array(version_id, previous_version_id)) AS side"
    )
    lines_df = sides_df.join(
        files_df.selectExpr("version_id AS side", "content"), "side"
    ).selectExpr(
        *pair_cols,
        "side = version_id AS is_new",
        f"posexplode_outer({split_lines('content')}) AS (position, line)",
    )
    counts_df = lines_df.groupBy(
        *pair_cols, "line", *aliased_columns(is_header="position = 0")
    ).agg(*aliased_columns(was="count_if(NOT is_new)", now="count_if(is_new)"))
    return counts_df.groupBy(*pair_cols).agg(
        *aliased_columns(
            lines_kept="sum(if(NOT is_header, least(was, now), 0))",
            lines_added="sum(if(NOT is_header, greatest(now - was, 0), 0))",
            lines_removed="sum(if(NOT is_header, greatest(was - now, 0), 0))",
            header_changed="count_if(is_header AND was <> now) > 0",
        )
    )
