"""Jobs that load uploaded exports into the cleaned zone and publish them to the catalog."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulselake.datasets import (
    DATASETS,
    DATE_PARTITION_COLUMNS,
    HEALTH,
    WORKOUTS,
    Dataset,
)
from pulselake.functions.measures import kj_to_kcal
from pulselake.functions.sql import aliased_columns, union_all, with_columns
from pulselake.functions.times import midnight_literal
from pulselake.plans.erasure import archive_raw_tables, erase
from pulselake.plans.lake import Lake
from pulselake.plans.live_days import LiveLake, load_messages
from pulselake.plans.loading import (
    append_exports,
    import_history,
    merge_exports,
    recover_exports,
)
from pulselake.plans.publishing import curate_days
from pulselake.plans.versions import VersionedLake
from pulselake.plans.workflow import (
    ACTIVE_KCAL,
    daily_totals,
    read_published,
    run_exports,
    bootstrap_from_history,
    summarize_days,
    summarize_run,
)
from pulselake.queries import DEFAULT_RUN_DATE
from pulselake.sources.catalog import new_database_name
from pulselake.sources.tables import (
    ERASURE_REQUESTS,
    EXPORT_FILES,
    HEALTH_READINGS,
    HISTORY,
    STREAM_RECORDS,
    WORKOUT_SESSIONS,
)
from pulselake.sources.workspace import materialize


def _clean(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    lake = Lake.empty(spark)
    merge_exports(lake, dataset, EXPORT_FILES.read(spark, data_dir))
    return lake.cleaned(dataset).read()


def clean_health_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid version of each health export into the typed, date-partitioned cleaned zone."""
    return _clean(spark, data_dir, HEALTH)


def clean_workout_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid version of each workout export into the typed, date-partitioned cleaned zone."""
    return _clean(spark, data_dir, WORKOUTS)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Clean, curate and publish the exports for ``run_date``, then summarize the output per dataset."""
    lake = Lake.empty(spark)
    database = new_database_name()
    run_exports(lake, EXPORT_FILES.read(spark, data_dir), database, run_date)
    return summarize_run(lake, database, run_date)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run over all dates after its first stage, resume from persisted state, and return daily row counts."""
    lake = Lake.empty(spark)
    database = new_database_name()
    files_df = EXPORT_FILES.read(spark, data_dir)
    run_exports(lake, files_df, database, last_stage="clean_health")
    run_exports(lake, files_df, database)
    return summarize_days(lake, database)


def append_exports_to_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid export version to the cleaned history and return daily row counts before and after."""
    lake = Lake.empty(spark)
    files_df = EXPORT_FILES.read(spark, data_dir)

    def append_dataset(dataset: Dataset) -> DataFrame:
        import_history(lake, dataset, HISTORY[dataset].read(spark, data_dir))
        return append_exports(lake, dataset, files_df)

    return union_all(lake.for_each_dataset(append_dataset)).filter("day IS NOT NULL")


def merge_health_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected health exports into the cleaned history. Each export replaces only its own rows."""
    lake = Lake.empty(spark)
    import_history(lake, HEALTH, HEALTH_READINGS.read(spark, data_dir))
    merge_exports(lake, HEALTH, EXPORT_FILES.read(spark, data_dir))
    return lake.cleaned(HEALTH).read()


def refresh_curated_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge workout exports into the history and rebuild only the affected curated partitions."""
    lake = Lake.empty(spark)
    import_history(lake, WORKOUTS, WORKOUT_SESSIONS.read(spark, data_dir))
    curate_days(lake, WORKOUTS)
    changed_partitions = merge_exports(
        lake, WORKOUTS, EXPORT_FILES.read(spark, data_dir), recurate=True
    )
    summary_table = lake.curated(WORKOUTS)
    return with_columns(
        summary_table.read(), recomputed=summary_table.is_in(changed_partitions)
    )


def recover_day_first_exports(
    spark: SparkSession, data_dir: str, time_format: str = "dd/MM/yyyy HH:mm:ss"
) -> DataFrame:
    """Reprocess export versions rejected for using ``time_format`` timestamps and list the recovered lines."""
    lake = Lake.empty(spark)
    files_df = EXPORT_FILES.read(spark, data_dir)

    def recover_dataset(dataset: Dataset) -> DataFrame:
        recovered_df = recover_exports(lake, dataset, files_df, time_format).read()
        event_columns = aliased_columns(
            dataset=f"'{dataset.name}'", event_time=dataset.time.name
        )
        return recovered_df.select(
            "version_id",
            "line_no",
            "account_id",
            *event_columns,
            *DATE_PARTITION_COLUMNS,
        )

    return union_all(lake.for_each_dataset(recover_dataset))


def run_workflow_appending(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Process ``run_date`` twice in append mode and count the cleaned and curated rows after each run."""
    lake = Lake.empty(spark)
    database = new_database_name()
    snapshots = []
    bootstrap_from_history(lake, data_dir, curated=False)

    def summarize_zones(run_no: int, dataset: Dataset) -> DataFrame:
        cleaned_df = (
            lake.cleaned(dataset)
            .read()
            .select(
                *aliased_columns(
                    on_day=f"make_date(year, month, day) <=> DATE '{run_date}'"
                )
            )
        )
        curated_df = read_published(lake, database, dataset).select(
            *aliased_columns(is_curated="true", kcal=ACTIVE_KCAL[dataset])
        )
        count_columns = aliased_columns(
            cleaned_rows="count(on_day)",
            day_rows="count_if(on_day)",
            curated_rows="count(is_curated)",
        )
        run_columns = aliased_columns(run_no=str(run_no), dataset=f"'{dataset.name}'")
        return union_all([cleaned_df, curated_df]).select(
            *run_columns, *count_columns, *aliased_columns(active_kcal="sum(kcal)")
        )

    for run_no in (1, 2):
        run_exports(
            lake, EXPORT_FILES.read(spark, data_dir), database, run_date, mode="append"
        )
        snapshots.append(
            materialize(
                union_all(summarize_zones(run_no, dataset) for dataset in DATASETS),
                "run-state",
            )
        )
    return union_all(snapshots)


def fill_days_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stream messages for days without an export and return daily totals. Later exports replace those rows."""
    lake = LiveLake.empty(spark)
    bootstrap_from_history(lake, data_dir)

    def load_and_summarize(dataset: Dataset) -> DataFrame:
        load_messages(lake, dataset, STREAM_RECORDS.read(spark, data_dir))
        merge_exports(lake, dataset, EXPORT_FILES.read(spark, data_dir), recurate=True)
        kcal_expr = (
            kj_to_kcal("active_energy_kj")
            if dataset is HEALTH
            else "active_energy_kcal"
        )
        group_keys = aliased_columns(
            dataset=f"'{dataset.name}'",
            account_id="account_id",
            activity_date="make_date(year, month, day)",
        )
        aggregations = aliased_columns(
            exported_rows="count_if(digest IS NULL)",
            live_rows="count(digest)",
            active_kcal=f"sum({kcal_expr})",
        )
        return (
            lake.cleaned(dataset)
            .read()
            .filter("day IS NOT NULL")
            .groupBy(*group_keys)
            .agg(*aggregations)
        )

    return union_all(lake.for_each_dataset(load_and_summarize))


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply account erasure requests to the raw, cleaned and curated zones and return a per-day audit report."""
    lake = Lake.empty(spark)
    archive_raw_tables(lake, data_dir)
    bootstrap_from_history(lake, data_dir)
    return erase(lake, ERASURE_REQUESTS.read(spark, data_dir), new_database_name())


def restore_lake_version(
    spark: SparkSession, data_dir: str, undo_from: dt.date = dt.date(2025, 2, 1)
) -> DataFrame:
    """Load uploads as two versions split at ``undo_from``, roll back the second, and summarize each version by day."""
    lake = VersionedLake(Lake.empty(spark))
    files_df = EXPORT_FILES.read(spark, data_dir)
    lake.start(
        {dataset: table.read(spark, data_dir) for dataset, table in HISTORY.items()}
    )
    restore_point = lake.load(
        files_df.filter(f"arrived_at < {midnight_literal(undo_from)}")
    )
    lake.load(files_df.filter(f"arrived_at >= {midnight_literal(undo_from)}"))
    lake.restore(restore_point)

    def summarize_version(version: int, dataset: Dataset) -> DataFrame:
        totals_df = daily_totals(
            dataset,
            lake.read("cleaned", dataset, version),
            lake.read("curated", dataset, version),
        )
        return totals_df.selectExpr(f"{version} AS lake_version", "*")

    return union_all(
        summarize_version(version, dataset)
        for version in lake.versions()
        for dataset in DATASETS
    )
