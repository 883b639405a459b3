"""Test merging and appending uploads. All files, including the malformed ones, are synthetic."""

import datetime as dt

import pytest

from pulselake.datasets import HEALTH
from pulselake.plans.loading import (
    append_exports,
    import_history,
    merge_exports,
    recover_exports,
    rejected_versions,
)
from pulselake.plans.publishing import curate_days
from pulselake.sources.tables import EXPORT_FILES, HEALTH_READINGS
from tests.rows import (
    parse_timestamp,
    data_files,
    make_df,
    make_reading,
    make_upload,
    values,
)
from tests.stops import stopping_at

CORRECTION_UPLOAD = make_upload(5, "2025-01-30 08:00,100", "2025-01-31,200")


@pytest.fixture
def history(lake):
    """Return a lake where account 1's January 30 export has rows dated January 28, January 30 and null."""
    rows = [
        make_reading("2025-01-28", dietary_energy_kj=1),
        make_reading("2025-01-30", dietary_energy_kj=2),
        make_reading(None, dietary_energy_kj=3),
        make_reading("2025-01-30", account_id=2, dietary_energy_kj=4),
        make_reading(
            "2025-01-29", export_date=dt.date(2025, 1, 29), dietary_energy_kj=5
        ),
    ]
    import_history(lake, HEALTH, make_df(lake.spark, HEALTH_READINGS, rows))
    curate_days(lake, HEALTH)
    return lake


def merge(lake, *uploads):
    return merge_exports(
        lake, HEALTH, make_df(lake.spark, EXPORT_FILES, list(uploads)), recurate=True
    )


def read_cleaned_rows(lake):
    return values(lake.cleaned(HEALTH).read(), "day", "dietary_energy_kj")


def assert_correction_applied(lake):
    assert read_cleaned_rows(lake) == [(29, 5), (30, 4), (30, 100), (31, 200)]
    curated_rows = values(lake.curated(HEALTH).read(), "day", "calorias_consumidas")
    assert curated_rows == [(29, 1.19), (30, 0.96), (30, 23.9), (31, 47.8)]


def test_correction_replaces_export_rows_across_partitions(history):
    unaffected_files = {
        file for file in data_files(history.cleaned(HEALTH).path) if "day=29" in file
    }
    assert merge(history, CORRECTION_UPLOAD) == {
        (2025, 1, 28),
        (2025, 1, 30),
        (2025, 1, 31),
        (None, None, None),
    }
    assert_correction_applied(history)
    assert unaffected_files < data_files(history.cleaned(HEALTH).path)


def test_merging_new_export_preserves_existing_files(history):
    files_before = data_files(history.cleaned(HEALTH).path)
    assert merge(history, make_upload(1, "2025-01-28,1000", account_id=3)) == {
        (2025, 1, 28)
    }
    assert files_before < data_files(history.cleaned(HEALTH).path)
    assert values(
        history.curated(HEALTH).read({(2025, 1, 28)}), "calorias_consumidas"
    ) == [(0.24,), (239,)]


def test_merge_retry_after_append_does_not_duplicate_new_export(history):
    new_export = make_upload(1, "2025-01-28,1000", account_id=3)
    with stopping_at(history.cleaned(HEALTH).path, after_write=True):
        merge(history, new_export)
    merge(history, new_export)
    assert read_cleaned_rows(history).count((28, 1000)) == 1
    assert values(
        history.curated(HEALTH).read({(2025, 1, 28)}), "calorias_consumidas"
    ) == [(0.24,), (239,)]


def test_merge_is_idempotent(history):
    merge(history, CORRECTION_UPLOAD)
    files_before = data_files(history.cleaned(HEALTH).path)
    assert merge(history, CORRECTION_UPLOAD) == set()
    assert data_files(history.cleaned(HEALTH).path) == files_before
    assert history.upload_log(HEALTH).read().count() == 1


def test_header_only_version_deletes_export_rows(history):
    merge(history, make_upload(1))
    assert read_cleaned_rows(history) == [(29, 5), (30, 4)]


def test_merge_skips_stale_and_invalid_versions(history, caplog):
    merge(history, CORRECTION_UPLOAD)
    assert (
        merge(
            history,
            make_upload(4, "2025-01-30,7"),
            make_upload(6, "junk"),
            make_upload(7, content="Date"),
        )
        == set()
    )
    assert_correction_applied(history)
    reasons = values(
        rejected_versions(history, HEALTH),
        "version_id",
        "status",
        "left(missing_headers, 18)",
    )
    assert reasons == [
        (6, "bad_time", None),
        (7, "missing_columns", "Active Energy (kJ)"),
    ]
    assert "'bad_time': 1" in caplog.text


@pytest.mark.parametrize(
    ("table", "stop"),
    [
        ("curated", {"losing": "year=2025/month=1/day=30"}),
        ("cleaned", {"losing": "year=2025/month=1/day=30"}),
        ("cleaned", {"after_write": True}),
        ("upload_log", {}),
    ],
)
def test_interrupted_merge_recovers_on_retry(history, table, stop):
    with stopping_at(getattr(history, table)(HEALTH).path, **stop):
        merge(history, CORRECTION_UPLOAD)
    merge(history, CORRECTION_UPLOAD)
    assert_correction_applied(history)


def test_append_keeps_all_valid_versions_and_existing_files(spark, history):
    files_before = data_files(history.cleaned(HEALTH).path)
    files_df = make_df(
        spark,
        EXPORT_FILES,
        [
            CORRECTION_UPLOAD,
            CORRECTION_UPLOAD | {"version_id": 6},
            make_upload(7, "junk"),
        ],
    )
    row_counts_df = append_exports(history, HEALTH, files_df).filter("day >= 29")
    counts = values(row_counts_df, "day", "rows_before", "rows_appended", "rows_after")
    assert counts == [(29, 1, 0, 1), (30, 2, 2, 4), (31, 0, 2, 2)]
    assert files_before < data_files(history.cleaned(HEALTH).path)
    assert values(rejected_versions(history, HEALTH), "version_id") == [(7,)]


def test_recovered_rows_have_all_cleaned_columns_and_no_duplicates(spark, lake):
    day_first_timestamp = "02/01/2025 03:04:05"
    uploads = [
        make_upload(1, f"{day_first_timestamp},7", ",8"),
        make_upload(2, day_first_timestamp, "2025-01-02"),
        make_upload(3, "NA"),
    ]
    for _ in range(2):
        table = recover_exports(
            lake, HEALTH, make_df(spark, EXPORT_FILES, uploads), "dd/MM/yyyy HH:mm:ss"
        )
    assert set(HEALTH.columns) < set(table.read().columns)
    recovered_rows = values(table.read(), "line_no", "date", "dietary_energy_kj")
    assert recovered_rows == [
        (1, parse_timestamp("2025-01-02 03:04:05"), 7),
        (2, None, 8),
    ]
