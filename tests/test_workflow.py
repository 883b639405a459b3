"""End-to-end tests for the upload-to-catalog workflow and its CLI. All files are synthetic."""

import datetime as dt
import os
from pathlib import Path

import pytest

from pulselake.cli import main
from pulselake.datasets import HEALTH, WORKOUTS
from pulselake.plans.loading import rejected_versions
from pulselake.plans.workflow import (
    StageFailed,
    run_exports,
    summarize_days,
    summarize_run,
)
from pulselake.queries.index import all_jobs
from pulselake.sources.tables import EXPORT_FILES
from pulselake.streaming.landing import routed_records
from tests.rows import DAY, make_df, make_upload, values
from tests.stops import stopping_at

NEXT_DAY = DAY + dt.timedelta(days=1)
UPLOADS = [
    make_upload(1, "2025-01-30 08:00,,,1000,,,2", "2025-01-31,,,500", ",,,1"),
    make_upload(
        2,
        "Run,2025-01-30,,100,,,,,5",
        "Run,2025-01-30,,50",
        ",2025-01-30",
        dataset=WORKOUTS,
    ),
    make_upload(3, "junk", account_id=2),
    make_upload(4, "Walk,2025-01-30,,10", dataset=WORKOUTS, account_id=2),
    make_upload(5, "2025-01-31 09:00", export_date=NEXT_DAY),
]
EXPECTED_DAILY_COUNTS = [
    ("health", DAY, 1, 1, 1),
    ("health", NEXT_DAY, 2, 2, 2),
    ("workouts", DAY, 4, 2, 3),
]


@pytest.fixture
def files(spark):
    return make_df(spark, EXPORT_FILES, UPLOADS)


@pytest.fixture
def raw_folder(lake):
    for upload in UPLOADS:
        path = Path(lake.raw, str(upload["account_id"]), upload["file_name"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(upload["content"], encoding="utf-8")


def test_rerun_is_idempotent_and_next_day_loads_incrementally(lake, files, database):
    for _ in range(2):
        run_exports(lake, files, database, DAY)
        summary = values(summarize_run(lake, database, DAY))
        assert summary == [
            ("health", 1, 1, 3, 1, 239, 2),
            ("workouts", 2, 0, 4, 2, 160, 5),
        ]
    run_exports(lake, files, database, NEXT_DAY)
    assert values(summarize_days(lake, database)) == EXPECTED_DAILY_COUNTS


def test_run_aborts_at_first_failed_stage(spark, lake, files, database):
    blocked_path = Path(lake.root, "cleaned", WORKOUTS.cleaned_folder)
    blocked_path.parent.mkdir(parents=True)
    blocked_path.write_text("a file where the dataset's folder belongs")
    with pytest.raises(StageFailed) as exc_info:
        run_exports(lake, files, database, DAY)
    assert exc_info.value.stage == "clean_workouts"
    assert lake.cleaned(HEALTH).partitions() and not lake.curated(HEALTH).partitions()
    assert not spark.catalog.databaseExists(database)


@pytest.mark.parametrize(
    ("zone", "dataset"),
    [("cleaned", HEALTH), ("upload_log", WORKOUTS), ("curated", HEALTH)],
)
def test_interrupted_run_completes_on_restart(lake, files, database, zone, dataset):
    with stopping_at(getattr(lake, zone)(dataset).path, after_write=True):
        run_exports(lake, files, database)
    run_exports(lake, files, database)
    assert values(summarize_days(lake, database)) == EXPECTED_DAILY_COUNTS


@pytest.mark.usefixtures("raw_folder")
def test_cli_commands_load_raw_files_into_catalog(lake, database, capsys):
    target_args = ["--root", lake.root, "--database", database]
    main(["run", *target_args, "--date", str(DAY)])
    assert "239.0" in capsys.readouterr().out
    main(["rejected", "--root", lake.root])
    assert "bad_time" in capsys.readouterr().out

    main(["watch", *target_args, "--drain"])
    assert values(summarize_days(lake, database)) == EXPECTED_DAILY_COUNTS
    main(["compact", "--root", lake.root])
    main(["backfill", *target_args, "--first", str(DAY)])
    assert values(summarize_days(lake, database)) == EXPECTED_DAILY_COUNTS


def test_watch_ingests_corrections_and_validates_every_file(lake, database):
    def write_raw_export(folder, content):
        Path(lake.raw, folder).mkdir(parents=True, exist_ok=True)
        Path(lake.raw, folder, HEALTH.file_name(DAY)).write_text(content)

    for folder in ("7/2025/01", "8/2025/01", "some one", ""):
        write_raw_export(folder, make_upload(1, "2025-01-30,100")["content"])
    write_raw_export("9", "")
    main(
        watch_args := ["watch", "--root", lake.root, "--database", database, "--drain"]
    )
    write_raw_export("7/2025/01", make_upload(1, "2025-01-30,999")["content"])
    write_raw_export("6", make_upload(1, "2025-01-30,6")["content"])
    os.utime(Path(lake.raw, "6", HEALTH.file_name(DAY)), (0, 86_400))
    main(watch_args)
    assert values(lake.cleaned(HEALTH).read(), "account_id", "dietary_energy_kj") == [
        (6, 6),
        (7, 999),
        (8, 100),
    ]
    assert values(rejected_versions(lake, HEALTH), "account_id", "status") == [
        (None, "no_account")
    ] * 2 + [(9, "empty")]


@pytest.mark.usefixtures("raw_folder")
def test_sql_command_queries_appended_runs_without_existing_catalog_tables(
    lake, database, capsys
):
    sql_args = ["sql", "--root", lake.root, "--database", f"{database}_reader"]
    with pytest.raises(FileNotFoundError):
        main([*sql_args, "SELECT 1"])
    for _ in range(2):
        main(
            [
                "run",
                "--root",
                lake.root,
                "--database",
                database,
                "--date",
                str(DAY),
                "--mode",
                "append",
            ]
        )
    capsys.readouterr()
    main(
        [
            *sql_args,
            "SELECT (SELECT count(*) FROM healthdata) AS readings, count(*) AS summaries FROM workouts",
        ]
    )
    assert capsys.readouterr().out == "readings,summaries\n3,4\n"


def test_land_command_drains_stream(lake, odd_dir):
    main(
        ["land", "--root", lake.root, "--tables", odd_dir, "--route-errors", "--drain"]
    )
    assert values(routed_records(lake).select("route").distinct()) == [
        ("data",),
        ("errors",),
    ]


def test_jobs_are_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())
    main(
        [
            "job",
            "workout_streaks",
            "--tables",
            odd_dir,
            "--output",
            str(tmp_path / "streaks"),
        ]
    )
    assert "streak_days" in spark.read.parquet(str(tmp_path / "streaks")).columns
