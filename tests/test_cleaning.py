"""Test upload validation and cleaning. All files, including the malformed ones, are synthetic."""

import datetime as dt

import pytest

from pulselake.datasets import HEALTH, WORKOUTS
from pulselake.operators.cleaning import clean_exports, clean_rows, normalize_headers
from pulselake.operators.exports import (
    identify_exports,
    validate_files,
    latest_versions,
    open_files,
)
from pulselake.sources.export_folder import read_export_folder
from pulselake.sources.tables import EXPORT_FILES
from tests.rows import DAY, parse_timestamp, make_df, make_upload, values


def test_export_file_name_requires_exact_pattern_and_single_valid_date(spark):
    exports = {
        "HealthAutoExport-2024-02-29-2024-02-29.csv": ("health", dt.date(2024, 2, 29)),
        "Workouts-20250130_000000-20250130_235959.csv": ("workouts", DAY),
    }
    invalid_names = [
        "HealthAutoExport-2025-02-29-2025-02-29.csv",
        "HealthAutoExport-2025-01-30-2025-01-31.csv",
        "HealthAutoExport-2025-01-30-2025-01-30.csv.tmp",
        "HealthAutoExport-2025-01-30-2025-01-30xcsv",
        "workouts-20250130_000000-20250130_235959.csv",
        "Workouts-20250130_000000-20250130_120000.csv",
    ]
    expected = exports | dict.fromkeys(invalid_names, ("other", None))
    files_df = identify_exports(
        make_df(
            spark, EXPORT_FILES, [make_upload(1, file_name=name) for name in expected]
        )
    )
    assert {
        name: tuple(rest)
        for name, *rest in values(files_df, "file_name", "dataset", "export_date")
    } == expected


def test_validation_assigns_first_matching_status(spark):
    files = [
        make_upload(1, "junk", file_name="notes.txt"),
        make_upload(2, content=None),
        make_upload(3, content=",".join(HEALTH.headers[:-2]) + "\njunk"),
        make_upload(4, "2025-01-30", "", "NA", "30/01/2025", "junk"),
        make_upload(5),
    ]
    validated_df = validate_files(make_df(spark, EXPORT_FILES, files))
    assert values(
        validated_df,
        "version_id",
        "status",
        "missing_headers",
        "data_lines",
        "first_bad_line",
    ) == [
        (1, "ignored", None, None, None),
        (2, "empty", None, 0, None),
        (
            3,
            "missing_columns",
            "Apple Stand Hour (hours)|Walking Speed (km/hr)",
            1,
            None,
        ),
        (4, "bad_time", None, 4, 3),
        (5, "ok", None, 0, None),
    ]


def test_latest_version_is_selected_by_arrival_time_then_version_id(spark):
    late_arrival = parse_timestamp("2025-03-01")
    files = [
        make_upload(1, arrived_at=late_arrival),
        make_upload(2, arrived_at=late_arrival),
        make_upload(3),
        make_upload(4, account_id=2),
    ]
    assert values(
        latest_versions(make_df(spark, EXPORT_FILES, files)), "version_id"
    ) == [(2,), (4,)]


def test_each_file_is_parsed_using_its_own_header(spark):
    reordered_header = ",".join(
        ["Unused", *reversed(HEALTH.headers), "Dietary Energy (kJ)"]
    )
    files = [
        make_upload(1, "2025-01-30,1,2"),
        make_upload(
            2, content=f"{reordered_header}\nx,,,,,,,20,10,2025-01-31,99,surplus"
        ),
    ]
    cleaned_df = clean_exports(open_files(make_df(spark, EXPORT_FILES, files)), HEALTH)
    assert values(
        cleaned_df, "day", "dietary_energy_kj", "resting_energy_kj", "active_energy_kj"
    ) == [
        (30, 1, 2, None),
        (31, 10, 20, None),
    ]


def test_clean_rows_accepts_spark_csv_reader_output(spark, tmp_path):
    file = make_upload(
        1, "Run,2025-01-30 07:00,0:30:00,1,2,3,4,2000.0,NaN", dataset=WORKOUTS
    )
    (tmp_path / "one.csv").write_text(file["content"], encoding="utf-8")
    raw_df = spark.read.csv(str(tmp_path / "one.csv"), header=True)
    expected = (
        "Run",
        parse_timestamp("2025-01-30 07:00"),
        "0:30:00",
        1,
        2,
        3,
        4,
        2000,
        None,
        2025,
        1,
        30,
    )
    assert values(clean_rows(raw_df, WORKOUTS)) == [expected]
    with pytest.raises(ValueError, match="Step Count"):
        clean_rows(raw_df.drop("Step Count"), WORKOUTS)


def test_normalize_headers_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="x_a"):
        normalize_headers(spark.sql("SELECT 1 AS `X (a)`, 2 AS `X [a]`"))


def test_export_folder_is_read_as_export_files_table(spark, tmp_path):
    name = HEALTH.file_name(DAY)
    earlier_name = HEALTH.file_name(dt.date(2025, 1, 29))
    for path in (f"7/{name}", f"8/{earlier_name}", name, "7/notes.txt"):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(f"é\r\n{path}", encoding="utf-8", newline="")

    files_df = read_export_folder(spark, str(tmp_path))
    assert files_df.dtypes == make_df(spark, EXPORT_FILES, []).dtypes
    assert values(files_df, "account_id", "file_name", "content") == [
        (None, name, f"é\r\n{name}"),
        (7, name, f"é\r\n7/{name}"),
        (8, earlier_name, f"é\r\n8/{earlier_name}"),
    ]
    assert values(
        read_export_folder(spark, str(tmp_path), export_date=DAY), "account_id"
    ) == [(None,), (7,)]
    assert values(
        read_export_folder(spark, str(tmp_path), account_id=5), "account_id"
    ) == [(5,), (7,), (8,)]
