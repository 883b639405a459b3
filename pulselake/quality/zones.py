"""Cleaned zone audits: duplicate loads, late- or early-arriving rows and missing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.datasets import EXPORT_KEY, HEALTH, WORKOUTS, Dataset
from pulselake.functions.measures import kj_to_kcal
from pulselake.functions.sql import string_literals, aliased_columns, with_columns
from pulselake.functions.times import duration_seconds

_ACTIVE_KCAL = {HEALTH: kj_to_kcal("active_energy_kj"), WORKOUTS: "active_energy_kcal"}


def find_duplicate_loads(cleaned_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return exports in which every row is duplicated, with the excess active energy from the duplicates."""
    row_counts_df = cleaned_df.groupBy(*dataset.columns).agg(
        *aliased_columns(copies="count(*)")
    )
    exports_df = row_counts_df.groupBy(
        *aliased_columns(dataset=f"'{dataset.name}'"), *EXPORT_KEY
    ).agg(
        *aliased_columns(
            loads="min(copies)",
            stored_rows="sum(copies)",
            distinct_rows="count(*)",
            surplus_kcal=f"sum((copies - 1) * {_ACTIVE_KCAL[dataset]})",
        )
    )
    return exports_df.filter("loads > 1")


def off_day_rows(cleaned_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count each day's rows that arrived in another day's export and were therefore missed by its single-day run."""
    time_col = dataset.time.name
    lateness_df = with_columns(
        cleaned_df.filter(f"{time_col} IS NOT NULL"),
        days_late=f"datediff(export_date, date({time_col}))",
    )
    return lateness_df.groupBy(
        *aliased_columns(dataset=f"'{dataset.name}'", activity_date=f"date({time_col})")
    ).agg(
        *aliased_columns(
            same_day_rows="count_if(days_late = 0)",
            late_rows="count_if(days_late > 0)",
            early_rows="count_if(days_late < 0)",
            late_accounts="count(DISTINCT if(days_late > 0, account_id, NULL))",
            max_days_late="max(if(days_late > 0, days_late, NULL))",
        )
    )


def curation_losses(sessions_df: DataFrame) -> DataFrame:
    """Count each day's cleaned sessions that reach the curated summary, and those missing a type or valid duration."""
    is_missing_duration = (
        f"workout_type IS NOT NULL AND {duration_seconds('duration')} IS NULL"
    )
    return (
        sessions_df.filter("start IS NOT NULL")
        .groupBy(*aliased_columns(activity_date="date(start)"))
        .agg(
            *aliased_columns(
                cleaned_rows="count(*)",
                curated_rows="count(DISTINCT workout_type)",
                published_sessions="count(workout_type)",
                untyped_sessions="count_if(workout_type IS NULL)",
                untyped_kcal="sum(if(workout_type IS NULL, active_energy_kcal, NULL))",
                no_duration_sessions=f"count_if({is_missing_duration})",
            )
        )
    )


def profile_measures(cleaned_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute exact statistics per day and measure, to monitor coverage and detect unit or sensor changes."""
    time_col = dataset.time.name
    values_df = cleaned_df.filter(f"{time_col} IS NOT NULL").selectExpr(
        f"date({time_col}) AS activity_date",
        f"posexplode(array({', '.join(dataset.measures)})) AS (measure, value)",
    )
    stats_df = values_df.groupBy("activity_date", "measure").agg(
        *aliased_columns(
            row_count="count(*)",
            null_count="count(*) - count(value)",
            distinct_count="count(DISTINCT value)",
            min_value="min(value)",
            max_value="max(value)",
            mean_value="avg(value)",
            stddev_value="stddev_samp(value)",
        )
    )
    return with_columns(
        stats_df, measure=f"array({string_literals(dataset.measures)})[measure]"
    )


def missing_exports(cleaned_df: DataFrame) -> DataFrame:
    """Return the gaps in each account's loaded export dates, up to the latest date across all accounts."""
    loaded_df = cleaned_df.select(*EXPORT_KEY).distinct()
    latest_date = cleaned_df.select(F.max("export_date")).scalar()
    next_date = "lead(export_date) OVER (PARTITION BY account_id ORDER BY export_date)"
    gaps_df = with_columns(
        loaded_df.withColumn("latest", latest_date), following=next_date
    ).select(
        "account_id",
        *aliased_columns(
            gap_start="export_date + 1",
            gap_end="coalesce(following - 1, latest)",
            missing_days="datediff(coalesce(following - 1, latest), export_date)",
            is_open="following IS NULL",
        ),
    )
    return gaps_df.filter("missing_days > 0")
