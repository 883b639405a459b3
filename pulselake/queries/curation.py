"""Jobs that build and publish curated tables from the cleaned history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulselake.datasets import DATE_PARTITION_COLUMNS, HEALTH, WORKOUTS, Dataset
from pulselake.functions.sql import aliased_columns, union_all
from pulselake.operators.curation import (
    CURATED_SCHEMAS,
    curate_workouts,
    project_workouts,
    round_numeric,
)
from pulselake.plans.lake import Lake
from pulselake.plans.publishing import curate_days, query_lake, register_curated
from pulselake.queries import DEFAULT_RUN_DATE
from pulselake.sources.catalog import new_database_name
from pulselake.sources.tables import HISTORY, WORKOUT_SESSIONS

_PUBLISHED_DAYS_SQL = """
SELECT make_date(year, month, day) AS activity_date, nvl(readings, 0) AS readings, nvl(accounts, 0) AS accounts,
       consumed_kcal, spent_kcal, active_kcal, nvl(sessions, 0) AS sessions, workout_minutes, workout_kcal, main_type
FROM (
    SELECT year, month, day, count(*) AS readings, count(DISTINCT account_id) AS accounts,
           sum(calorias_consumidas) AS consumed_kcal, sum(calorias_gastas) AS spent_kcal,
           sum(calorias_ativas_kcal) AS active_kcal
    FROM healthdata GROUP BY ALL
) FULL JOIN (
    SELECT year, month, day, sum(quantidade_no_dia) AS sessions, sum(duracao_min) AS workout_minutes,
           sum(energia_ativa_kcal) AS workout_kcal,
           min(struct(-quantidade_no_dia, tipo_de_exercicio)).tipo_de_exercicio AS main_type
    FROM workouts GROUP BY ALL
) USING (year, month, day)
"""


def _curate(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    first: dt.date | None,
    last: dt.date | None,
) -> DataFrame:
    lake = Lake.empty(spark)
    curate_days(
        lake, dataset, first, last, cleaned=HISTORY[dataset].read(spark, data_dir)
    )
    return lake.curated(dataset).read()


def curate_health_day(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Curate one day's health rows: convert to kcal, derive energy expenditure and heart rate midpoint, and round."""
    return _curate(spark, data_dir, HEALTH, run_date, run_date)


def curate_workouts_day(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Curate one day's workouts into totals, means and session counts per workout type."""
    return _curate(spark, data_dir, WORKOUTS, run_date, run_date)


def backfill_curated_health(
    spark: SparkSession,
    data_dir: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Backfill the curated health table for a date range (all dates by default) in a single job."""
    return _curate(spark, data_dir, HEALTH, first, last)


def backfill_curated_workouts(
    spark: SparkSession,
    data_dir: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Backfill the curated workout summary for a date range (all dates by default) in a single job."""
    return _curate(spark, data_dir, WORKOUTS, first, last)


def register_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate and register both datasets, then list the partitions visible through the catalog."""
    lake = Lake.empty(spark)
    lake.for_each_dataset(
        lambda dataset: curate_days(
            lake, dataset, cleaned=HISTORY[dataset].read(spark, data_dir)
        )
    )

    def summarize_partitions(dataset: Dataset, table_name: str) -> DataFrame:
        table_df = spark.table(table_name)
        summary_columns = aliased_columns(
            dataset=f"'{dataset.name}'",
            partition_path="concat('year=', year, '/month=', month, '/day=', day)",
            row_count="count",
            column_count=str(len(table_df.columns)),
        )
        return (
            table_df.groupBy(*DATE_PARTITION_COLUMNS).count().select(*summary_columns)
        )

    return union_all(
        summarize_partitions(*entry)
        for entry in register_curated(lake, new_database_name()).items()
    )


def query_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both datasets, then query daily totals with SQL in a new session using only the storage paths."""
    lake = Lake.empty(spark)
    lake.for_each_dataset(
        lambda dataset: curate_days(
            lake, dataset, cleaned=HISTORY[dataset].read(spark, data_dir)
        )
    )
    return query_lake(lake, new_database_name(), _PUBLISHED_DAYS_SQL)


def workout_session_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session with curated column names and its duration in seconds and minutes."""
    return round_numeric(project_workouts(WORKOUT_SESSIONS.read(spark, data_dir)))


def account_workout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a daily summary per account and workout type."""
    table = Lake.empty(spark).table(
        "curated/AccountWorkouts", f"account_id bigint, {CURATED_SCHEMAS[WORKOUTS]}"
    )
    table.replace(
        curate_workouts(WORKOUT_SESSIONS.read(spark, data_dir), per=["account_id"])
    )
    return table.read()
