"""Test the curated tables against hand-computed results."""

import datetime as dt

import pytest

from pulselake.datasets import HEALTH, WORKOUTS
from pulselake.operators import curation
from pulselake.operators.cleaning import clean_exports
from pulselake.operators.exports import open_files
from pulselake.plans.loading import import_history
from pulselake.plans.publishing import curate_days, register_curated
from pulselake.sources.catalog import register_table
from pulselake.sources.tables import EXPORT_FILES, HEALTH_READINGS, WORKOUT_SESSIONS
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    parse_timestamp,
    data_files,
    make_df,
    make_reading,
    make_upload,
    values,
)


def get_curated_rows(spark, dataset, *lines):
    files_df = make_df(spark, EXPORT_FILES, [make_upload(1, *lines, dataset=dataset)])
    cleaned_df = clean_exports(open_files(files_df), dataset)
    return values(
        curation.curate(curation.select_days(cleaned_df, dataset, DAY, DAY), dataset)
    )


def test_health_metrics_are_converted_derived_and_rounded(spark):
    assert get_curated_rows(
        spark,
        HEALTH,
        "2025-01-30 00:00:00,8000,7000,2000,151,50,1.005,4.567,12",
        "2025-01-30 12:00:00,NA,1000,,120,,0.5,,1",
        "2025-01-30 18:00:00,0,4,4,60,60,0,0,0",
        "2025-01-31 00:00:00,100,100,100,90,55,1,4,1",
    ) == [
        (
            1,
            parse_timestamp("2025-01-30 00:00"),
            1912,
            2151,
            1673,
            478,
            1.01,
            4.57,
            151,
            50,
            100.5,
            12,
            2025,
            1,
            30,
        ),
        (
            1,
            parse_timestamp("2025-01-30 12:00"),
            None,
            None,
            239,
            None,
            0.5,
            None,
            120,
            None,
            None,
            1,
            2025,
            1,
            30,
        ),
        (
            1,
            parse_timestamp("2025-01-30 18:00"),
            0,
            1.91,
            0.96,
            0.96,
            0,
            0,
            60,
            60,
            60,
            0,
            2025,
            1,
            30,
        ),
    ]


def test_workouts_are_aggregated_by_type(spark):
    assert get_curated_rows(
        spark,
        WORKOUTS,
        "Run,2025-01-30 07:00:00,00:30:00,300.5,9.5,170,150,4000,5.0",
        "Run,2025-01-30 18:00:00,00:15:30,150.25,,161,141,2000.0,2.5",
        "Yoga,2025-01-30 20:00:00,01:00:20,120,2.25,100,80,,",
        ",2025-01-30 21:00:00,00:10:00,50,3,110,90,500,0.4",
        "Run,2025-01-31 00:05:00,00:20:00,200,9,165,145,2500,3",
    ) == [
        ("Run", 45.5, 450.75, 9.5, 165.5, 145.5, 6000, 7.5, 2, 2025, 1, 30),
        ("Yoga", 60.33, 120, 2.25, 100, 80, None, None, 1, 2025, 1, 30),
    ]


def test_workout_summary_matches_joined_aggregates(spark, odd_dir):
    sessions_df = WORKOUT_SESSIONS.read(spark, odd_dir)
    metrics_df = curation.workout_totals(sessions_df).join(
        curation.workout_means(sessions_df), list(curation.SUMMARY_KEY)
    )
    joined_df = curation.attach_workout_counts(
        metrics_df, curation.workout_counts(sessions_df)
    )
    summary_df = curation.curate_workouts(sessions_df)
    assert_same_rows(
        summary_df, curation.round_numeric(joined_df).select(summary_df.columns)
    )


def test_round_numeric_preserves_names_order_and_non_fractional_columns(spark):
    df = spark.sql("SELECT 'x' AS `a.b`, 1.005D AS `c d`, 7L AS n, 2.125BD AS exact")
    rounded_df = curation.round_numeric(df)
    assert rounded_df.dtypes[:3] == df.dtypes[:3]
    assert values(rounded_df, "`a.b`", "`c d`", "n", "string(exact)") == [
        ("x", 1.01, 7, "2.13")
    ]


@pytest.fixture
def three_days(lake):
    rows = [
        make_reading(time)
        for time in ("2025-01-29 23:59:59", "2025-01-30", "2025-01-31", None)
    ]
    import_history(lake, HEALTH, make_df(lake.spark, HEALTH_READINGS, rows))
    return lake


def test_write_mode_controls_partition_replace_or_append(three_days):
    lake = three_days
    curated_table = three_days.curated(HEALTH)
    curate_days(lake, HEALTH)
    unaffected_files = {
        file for file in data_files(curated_table.path) if "day=30" not in file
    }

    curate_days(lake, HEALTH, DAY, DAY, mode="append")
    assert values(curated_table.read(), "day") == [(29,), (30,), (30,), (31,)]
    curate_days(lake, HEALTH, DAY, DAY)
    assert values(curated_table.read(), "day") == [(29,), (30,), (31,)]
    assert len(unaffected_files) == 2 and unaffected_files < data_files(
        curated_table.path
    )
    with pytest.raises(ValueError, match="mode"):
        curate_days(lake, HEALTH, mode="overwrite")


def test_rebuilding_date_range_drops_partitions_without_source_rows(three_days):
    lake = three_days
    curate_days(lake, HEALTH)
    curate_days(
        lake,
        HEALTH,
        first=DAY,
        cleaned=make_df(lake.spark, HEALTH_READINGS, [make_reading("2025-01-31")]),
    )
    assert values(lake.curated(HEALTH).read(), "day") == [(29,), (31,)]


def test_curating_empty_day_writes_no_rows(three_days):
    curate_days(three_days, HEALTH, dt.date(2020, 1, 1), dt.date(2020, 1, 1))
    assert three_days.curated(HEALTH).read().isEmpty()


def test_catalog_refresh_discovers_new_partitions(spark, three_days, database):
    lake = three_days
    curate_days(lake, HEALTH, DAY, DAY)
    tables = register_curated(lake, database)
    assert values(spark.table(tables[HEALTH]), "day") == [(30,)]
    assert spark.catalog.getTable(tables[HEALTH]).tableType == "EXTERNAL"
    for dataset, name in tables.items():
        assert spark.table(name).dtypes == lake.curated(dataset).read().dtypes

    curate_days(lake, HEALTH)
    assert register_curated(lake, database) == tables
    assert values(spark.sql(f"SELECT day FROM {database}.healthdata")) == [
        (29,),
        (30,),
        (31,),
    ]


def test_register_table_raises_if_name_exists_with_different_location(lake, database):
    register_table(lake.curated(HEALTH), database, "taken")
    with pytest.raises(ValueError, match="already exists"):
        register_table(lake.curated(WORKOUTS), database, "taken")
