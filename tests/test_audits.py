"""Test repairs and delivery audits against hand-computed results. All readings and uploads are synthetic."""

import pytest

from pulselake.quality.deliveries import reconcile_channels
from pulselake.quality.repairs import repair_readings
from pulselake.quality.uploads import arrival_delays
from pulselake.sources.tables import EXPORT_FILES, HEALTH_READINGS, STREAM_RECORDS
from tests.rows import (
    parse_timestamp,
    make_df,
    make_reading,
    make_record,
    make_upload,
    values,
)


def test_repair_changes_only_invalid_measures(spark):
    measures = (
        "heart_rate_max_bpm",
        "heart_rate_min_bpm",
        "active_energy_kj",
        "walking__running_distance_km",
    )
    cases = [
        ((250, 20, 100, 10), (250, 20, 100, 10, "")),
        ((None, None, None, None), (None, None, None, None, "")),
        ((60, 140, 100, 1), (140, 60, 100, 1, "heart_rate_order")),
        ((255, 60, 100, 1), (None, 60, 100, 1, "heart_rate_range")),
        ((0, 60, 100, 1), (None, 60, 100, 1, "heart_rate_range")),
        ((140, 60, 100, 500), (140, 60, 100, 0.5, "metres")),
        ((140, 60, 0, 500), (140, 60, 0, 500, "")),
        ((60, 140, -1, 500), (140, 60, None, 500, "negative|heart_rate_order")),
    ]
    rows = [
        make_reading("2025-01-30", account, **dict(zip(measures, inputs)))
        for account, (inputs, _) in enumerate(cases)
    ]
    repaired = values(
        repair_readings(make_df(spark, HEALTH_READINGS, rows)),
        "account_id",
        *measures,
        "repairs"
    )
    assert repaired == [
        (account, *expected) for account, (_, expected) in enumerate(cases)
    ]


def test_export_is_usable_at_first_valid_version_and_final_at_last(spark):
    files = [
        make_upload(
            1,
            "2025-01-30",
            account_id=1,
            arrived_at=parse_timestamp("2025-01-31 00:00"),
        ),
        make_upload(
            2,
            "2025-01-30",
            account_id=1,
            arrived_at=parse_timestamp("2025-01-31 05:00"),
        ),
        make_upload(
            3,
            "2025-01-30",
            account_id=2,
            arrived_at=parse_timestamp("2025-01-31 00:00:01"),
        ),
        make_upload(
            4, "no time", account_id=2, arrived_at=parse_timestamp("2025-01-31 09:00")
        ),
        make_upload(
            5, "no time", account_id=3, arrived_at=parse_timestamp("2025-01-30 23:00")
        ),
        make_upload(6, "2025-01-30", account_id=4, file_name="notes.txt"),
    ]
    delays_df = arrival_delays(make_df(spark, EXPORT_FILES, files), hours=(0, 3, 6))
    assert values(
        delays_df, "hours_after_midnight", "exports", "usable", "final", "usable_share"
    ) == [
        (0, 3, 1, 0, 1 / 3),
        (3, 3, 2, 1, 2 / 3),
        (6, 3, 2, 2, 2 / 3),
    ]


def test_channel_reconciliation_excludes_retries_and_superseded_versions(spark):
    def make_message(date: str, kilojoules: int) -> dict:
        return {"kind": "health", "date": date, "active_energy_kj": kilojoules}

    records = [
        make_record(1, make_message("2025-01-30 08:00", 1000)),
        make_record(2, make_message("2025-01-30 08:00", 1000)),
        make_record(3, make_message("2025-01-31 00:00", 2000)),
        make_record(4, {"kind": "workout", "start": "2025-01-30"}, account_id=2),
    ]
    files = [
        make_upload(1, "2025-01-30 08:00,,,9000"),
        make_upload(2, "2025-01-30 08:00,,,1000", "2025-01-30 09:00,,,2000", ",,,5000"),
        make_upload(3, "2025-01-30,,,1000", account_id=2),
    ]
    reconciled_df = reconcile_channels(
        make_df(spark, STREAM_RECORDS, records), make_df(spark, EXPORT_FILES, files)
    )
    report_columns = (
        "source",
        "messages",
        "export_rows",
        "streamed_kcal",
        "exported_kcal",
    )
    assert values(
        reconciled_df, "account_id", "day(activity_date)", *report_columns
    ) == [
        (1, 30, "both", 1, 2, pytest.approx(239), pytest.approx(717)),
        (1, 31, "stream_only", 1, 0, pytest.approx(478), None),
        (2, 30, "export_only", 0, 1, None, pytest.approx(239)),
    ]
