"""End-to-end pipeline from uploaded exports to catalog tables: clean, curate, register."""

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame

from pulselake.datasets import (
    DATASETS,
    DATE_PARTITION_COLUMNS,
    HEALTH,
    WORKOUTS,
    Dataset,
)
from pulselake.functions.sql import (
    string_literals,
    aliased_columns,
    quoted,
    union_all,
    with_columns,
)
from pulselake.operators.curation import select_days
from pulselake.plans.lake import Lake
from pulselake.plans.loading import append_latest_exports, import_history, merge_exports
from pulselake.plans.publishing import WriteMode, curate_days, register_curated
from pulselake.sources.partitioned import day_partition
from pulselake.sources.tables import HISTORY

logger = logging.getLogger(__name__)

STAGES = (
    "clean_health",
    "clean_workouts",
    "curate_health",
    "curate_workouts",
    "register",
)

ACTIVE_KCAL = {HEALTH: "calorias_ativas_kcal", WORKOUTS: "energia_ativa_kcal"}
_SOURCE_ROW_COUNT = {HEALTH: "1L", WORKOUTS: "quantidade_no_dia"}


class StageFailed(RuntimeError):
    """Raised when a workflow stage fails. Downstream stages are not run."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"stage {stage} failed; the stages after it were not run")
        self.stage = stage


def run_exports(
    lake: Lake,
    files_df: DataFrame,
    database: str,
    run_date: dt.date | None = None,
    *,
    mode: WriteMode = "replace",
    last_stage: str = STAGES[-1],
) -> None:
    """Run ``STAGES`` in order through ``last_stage`` for the exports of ``run_date`` (default: all dates).

    With a run date, only that day is curated, even if its exports contain rows for other days. All progress
    is persisted, so a failed or interrupted run can be completed by rerunning it. 'append' mode is not
    idempotent, however: every run appends its rows to both zones again.
    """
    load_fn = {"replace": merge_exports, "append": append_latest_exports}[mode]
    if run_date:
        files_df = files_df.filter(
            f"file_name IN ({string_literals(dataset.file_name(run_date) for dataset in DATASETS)})"
        )
    stage_fns = {
        "register": partial(
            register_curated,
            lake,
            database,
            days=run_date and {day_partition(run_date)},
        )
    }
    for dataset in DATASETS:
        stage_fns[f"clean_{dataset.name}"] = partial(load_fn, lake, dataset, files_df)
        stage_fns[f"curate_{dataset.name}"] = partial(
            curate_days, lake, dataset, run_date, run_date, mode=mode
        )
    for stage in STAGES[: STAGES.index(last_stage) + 1]:
        logger.info("starting stage %s", stage)
        try:
            stage_fns[stage]()
        except Exception as error:
            raise StageFailed(stage) from error


def bootstrap_from_history(lake: Lake, data_dir: str, curated: bool = True) -> None:
    """Backfill a new lake's cleaned zone from the history tables in ``data_dir``, then optionally curate it."""

    def backfill(dataset: Dataset) -> None:
        import_history(lake, dataset, HISTORY[dataset].read(lake.spark, data_dir))
        if curated:
            curate_days(lake, dataset)

    lake.for_each_dataset(backfill)


def read_published(lake: Lake, database: str, dataset: Dataset) -> DataFrame:
    """Read a curated dataset from its catalog table."""
    return lake.spark.table(f"{quoted(database)}.{dataset.table}")


def summarize_run(lake: Lake, database: str, run_date: dt.date) -> DataFrame:
    """Return one row per dataset with upload log, zone and catalog metrics for the exports of ``run_date``."""

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        run_filter = f"export_date = DATE '{run_date}'"
        upload_log_df = (
            lake.upload_log(dataset)
            .read({(run_date.year, run_date.month)})
            .filter(run_filter)
        )
        cleaned_df = lake.export_index(dataset).rows_of([run_date])
        curated_df = select_days(
            read_published(lake, database, dataset), dataset, run_date, run_date
        )
        combined_df = union_all(
            [
                upload_log_df.select("account_id", "status"),
                cleaned_df.select(*aliased_columns(is_cleaned="true")),
                curated_df.select(
                    *aliased_columns(
                        is_curated="true", kcal=ACTIVE_KCAL[dataset], km="distancia_km"
                    )
                ),
            ]
        )
        return combined_df.select(
            *aliased_columns(
                dataset=f"'{dataset.name}'",
                exports_loaded="count(DISTINCT if(status = 'ok', account_id, NULL))",
                versions_rejected="count_if(status <> 'ok')",
                cleaned_rows="count(is_cleaned)",
                curated_rows="count(is_curated)",
                active_kcal="sum(kcal)",
                distance_km="sum(km)",
            )
        )

    return union_all(map(summarize_dataset, DATASETS))


def summarize_days(lake: Lake, database: str) -> DataFrame:
    """Count cleaned rows, published rows and the source rows those represent, per dataset and day."""
    dfs = []
    for dataset in DATASETS:
        key_exprs = {
            "dataset": f"'{dataset.name}'",
            "activity_date": "make_date(year, month, day)",
        }
        cleaned_df = lake.cleaned(dataset).read().filter("day IS NOT NULL")
        dfs.append(cleaned_df.select(*aliased_columns(**key_exprs, is_cleaned="true")))
        dfs.append(
            read_published(lake, database, dataset).select(
                *aliased_columns(**key_exprs, lines=_SOURCE_ROW_COUNT[dataset])
            )
        )
    count_exprs = aliased_columns(
        cleaned_rows="count(is_cleaned)",
        curated_rows="count(lines)",
        covered_rows="coalesce(sum(lines), 0)",
    )
    return union_all(dfs).groupBy("dataset", "activity_date").agg(*count_exprs)


def daily_totals(
    dataset: Dataset, cleaned: DataFrame, curated: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Return daily row counts for both zones, ``extra_aggs`` over the cleaned rows, and curated kcal and km totals."""
    measures_df = curated.select(
        *DATE_PARTITION_COLUMNS,
        *aliased_columns(
            is_curated="true", kcal=ACTIVE_KCAL[dataset], km="distancia_km"
        ),
    )
    combined_df = union_all(
        [
            with_columns(cleaned.filter("day IS NOT NULL"), is_cleaned="true"),
            measures_df,
        ]
    )
    curated_aggs = {
        "curated_rows": "count(is_curated)",
        "active_kcal": "sum(kcal)",
        "distance_km": "sum(km)",
    }
    by_day = combined_df.groupBy(
        *aliased_columns(
            dataset=f"'{dataset.name}'", activity_date="make_date(year, month, day)"
        )
    )
    return by_day.agg(
        *aliased_columns(cleaned_rows="count(is_cleaned)", **extra_aggs, **curated_aggs)
    )
