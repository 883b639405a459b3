"""Tests for physical plan properties that query results on small datasets cannot verify."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from pulselake.datasets import HEALTH
from pulselake.operators.cleaning import clean_exports
from pulselake.operators.curation import curate_health, curate_workouts, select_days
from pulselake.operators.exports import (
    inspect_files,
    latest_versions,
    filter_by_name_prefix,
    filter_well_formed,
)
from pulselake.operators.messages import validate_records, parse_messages
from pulselake.plans.loading import import_history, merge_exports
from pulselake.queries.index import all_jobs
from pulselake.sources.tables import (
    EXPORT_FILES,
    HEALTH_READINGS,
    STREAM_RECORDS,
    WORKOUT_SESSIONS,
)
from tests.rows import DAY, make_df, make_reading


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cleaning_splits_each_file_once_without_shuffling(spark, odd_dir, plan):
    files_df = filter_by_name_prefix(
        spark.read.parquet(f"{odd_dir}/export_files.parquet"), HEALTH
    )
    cleaning_plan = plan(
        clean_exports(filter_well_formed(inspect_files(files_df)), HEALTH)
    )
    assert count_shuffles(cleaning_plan) == 0
    assert cleaning_plan.count("array_remove(split(") == 1
    assert "StringStartsWith(file_name,HealthAutoExport-)" in cleaning_plan


def test_merge_splits_each_file_once_without_shuffling_content(
    spark, lake, odd_dir, plan, monkeypatch
):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        write_plans.append(plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    merge_exports(lake, HEALTH, EXPORT_FILES.read(spark, odd_dir))
    [parsing_plan] = [
        write_plan for write_plan in write_plans if "content#" in write_plan
    ]
    assert (
        count_shuffles(parsing_plan) == 0
        and parsing_plan.count("array_remove(split(") == 1
    )


def test_filters_do_not_duplicate_message_parsing(spark, odd_dir, plan):
    records_df = STREAM_RECORDS.read(spark, odd_dir)
    filtered_df = parse_messages(records_df, HEALTH).filter("heart_rate_max_bpm > 0")
    for parsing_plan in map(
        plan, (filtered_df, validate_records(records_df).filter("reason IS NULL"))
    ):
        [fallback_branch] = re.findall(
            r"isnull\(parsed#\d+\.flawed\)\) THEN .*? WHEN (.*) END", parsing_plan
        )
        assert (
            parsing_plan.count("from_json("),
            fallback_branch.count("from_json("),
        ) == (3, 2)
        assert "EvalPython" not in parsing_plan


def test_curation_shuffles_only_partial_workout_aggregates(spark, odd_dir, plan):
    assert (
        count_shuffles(plan(curate_health(HEALTH_READINGS.read(spark, odd_dir)))) == 0
    )
    summary_plan = plan(curate_workouts(WORKOUT_SESSIONS.read(spark, odd_dir)))
    assert (
        count_shuffles(summary_plan) == 1
        and "partial_sum" in summary_plan
        and "Join" not in summary_plan
    )


def test_date_range_filter_is_pushed_down_to_scan(spark, lake, odd_dir, plan):
    unpartitioned_plan = plan(
        select_days(HEALTH_READINGS.read(spark, odd_dir), HEALTH, DAY, DAY)
    )
    assert (
        "GreaterThanOrEqual(date,2025-01-30T00:00), LessThan(date,2025-01-31T00:00)"
        in unpartitioned_plan
    )
    import_history(
        lake, HEALTH, make_df(spark, HEALTH_READINGS, [make_reading("2025-01-30")])
    )
    assert re.search(
        "PartitionFilters: .*make_date",
        plan(select_days(lake.cleaned(HEALTH).read(), HEALTH, DAY, DAY)),
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan):
    assert "1, Partial" in plan(latest_versions(EXPORT_FILES.read(spark, odd_dir)))
    assert "10, Partial" in plan(all_jobs()["monthly_distance_leaders"](spark, odd_dir))


def test_event_reconciliation_prunes_content_column(spark, odd_dir, plan):
    assert "content" not in plan(all_jobs()["reconcile_arrival_events"](spark, odd_dir))


@pytest.mark.parametrize(
    "job",
    [
        "account_retention",
        "daily_measure_correlations",
        "diff_export_versions",
        "heart_rate_after_workout",
        "merge_overlapping_workouts",
        "missing_day_gaps",
        "readings_during_workouts",
    ],
)
def test_jobs_use_equi_joins_and_no_python_udfs(spark, odd_dir, plan, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        plan(all_jobs()[job](spark, odd_dir)),
    )
