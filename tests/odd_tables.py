"""Generate small input tables dominated by edge cases. All data, including corrupted text, is synthetic.

The date range covers New York's daylight saving transition (02:00 to 03:00). Coarse-grained timestamps make
ties, adjacent intervals and exact boundary values common. The data is skewed: one account holds half of the rows.
"""

import datetime as dt
import json
from random import Random

from pulselake.datasets import DATASETS, HEALTH, WORKOUTS, Dataset, FieldType
from pulselake.sources.tables import InputTable
from tests.rows import DAY, INPUT_TABLES

ACCOUNTS = [1, 1, 1, 1, 2, 3, -4, 2**40]
TYPES = ["Run", "Run", "Run", "run", " Run\t", "Dança", "Danc\N{COMBINING CEDILLA}a"]
TYPES += ['A "b", c', "*", "", "🏃", "ｚ", None]
DURATIONS = ["00:30:00", "00:15:00", "0:05:01", "02:00:00", "00:00:00", "49:00:00"]
DURATIONS += ["30:00", "00:61:00", "0:10:00 ", None]
NUMBERS = ["1", "+2", "-3", "1.005", "12.0", ".5", "7.", "1e3"]
NUMBERS += ["1e999", "", "NA", "null", " 4", "1d", "0x1F", "٣", "Infinity"]
BAD_TIMES = [
    "junk",
    "2025-02-30",
    "2025-01-30 24:00",
    "2025-1-30",
    "2025-01-30 -0300",
    "2025-01-30 07:00:00.5",
    " ",
]
EXTRA_HEADERS = [
    "X (a)",
    "X [a]",
    "a_b",
    "",
    "Note, long",
    'Say "hi"',
    "Água\N{NO-BREAK SPACE}mL",
    "T\tC",
]
EXTRA_HEADERS += ["Date", "Start"]


def _random_time(rng: Random, days: int = 80) -> dt.datetime:
    if rng.random() < 0.01:
        return dt.datetime(2001, 1, 1)
    day = dt.datetime(2025, 3, 10) - dt.timedelta(days=rng.randrange(days))
    hour = rng.choice([0, 1, 2, 3, 12, 22, 23])
    return day + dt.timedelta(
        hours=hour, minutes=15 * rng.randrange(4), seconds=rng.choice([0, 0, 0, 1, 299])
    )


def _random_measures(rng: Random, dataset: Dataset) -> dict:
    choices = [None, None, 0, -1, 20, 60, 61, 64, 72, 250, 255]
    return {
        name: rng.choice(choices if name == "step_count" else [*choices, 0.125])
        for name in dataset.measures
    }


def _random_cleaned_rows(rng: Random, dataset: Dataset, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        timestamp = _random_time(rng) + dt.timedelta(
            microseconds=rng.choice([0] * 9 + [1])
        )
        row = {
            "account_id": rng.choice(ACCOUNTS),
            "export_date": max(timestamp.date(), DAY)
            + dt.timedelta(days=rng.choice([0, 0, 0, 0, 3, -1])),
            dataset.time.name: None if rng.random() < 0.03 else timestamp,
            **_random_measures(rng, dataset),
        }
        if dataset is WORKOUTS:
            row |= {
                "workout_type": rng.choice(TYPES),
                "duration": rng.choice(DURATIONS[:4] * 4 + DURATIONS),
            }
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    return rows


def _random_time_text(rng: Random, timestamp: dt.datetime) -> str:
    return timestamp.strftime(
        rng.choice(
            ["%F %T", "%F %T", "%FT%T", "%F %R", "%F %T -0300", "%FT%R +9999", "%F"]
        )
    )


def _csv_line(rng: Random, cells: list[str]) -> str:
    quote_all = rng.random() < 0.2

    def format_cell(cell: str) -> str:
        return (
            '"' + cell.replace('"', '""') + '"'
            if quote_all or set(cell) & set(',"')
            else cell
        )

    return ",".join(map(format_cell, cells))


def _random_file_content(
    rng: Random, dataset: Dataset, export_date: dt.date
) -> str | None:
    defect = rng.choice(
        ["none"] * 6 + ["empty", "lost header", "bad time", "day first", "mixed times"]
    )
    if defect == "empty":
        return rng.choice([None, "", "\N{BYTE ORDER MARK}", "\r\n\n"])
    headers = dataset.headers[defect == "lost header" :] + rng.sample(
        EXTRA_HEADERS, rng.choice([0, 0, 4])
    )
    if rng.random() < 0.5:
        rng.shuffle(headers)
    field_types = {field.header: field.kind for field in dataset.fields}

    def random_cell(header: str) -> str:
        timestamp = dt.datetime.combine(export_date, dt.time()) + dt.timedelta(
            hours=rng.choice([0, 7, 23, 24, -30])
        )
        time_values = {
            "bad time": [_random_time_text(rng, timestamp), rng.choice(BAD_TIMES)],
            "day first": [f"{timestamp:%d/%m/%Y %T}"],
            "mixed times": [
                f"{timestamp:%d/%m/%Y %T}",
                f"{timestamp:%F %T}",
                "31/02/2025 00:00:00",
            ],
        }.get(defect, [_random_time_text(rng, timestamp)])
        values_by_type = {
            FieldType.TIME: time_values * 5 + ["N/A"],
            FieldType.TEXT: TYPES,
            FieldType.DURATION: DURATIONS,
        }
        return rng.choice(values_by_type.get(field_types.get(header), NUMBERS)) or ""

    lines = [_csv_line(rng, headers)]
    for _ in range(rng.randrange(5)):
        cells = [*map(random_cell, headers), "", "surplus"][
            : len(headers) + rng.choice([0, 0, 0, 2, -3])
        ]
        lines += [_csv_line(rng, cells)] * rng.choice([1, 1, 2]) + [""] * rng.choice(
            [0, 0, 1]
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\N{BYTE ORDER MARK}", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _files(rng: Random) -> list[dict]:
    files = []
    for version_id in rng.sample(range(1000), 300):
        dataset = rng.choice(DATASETS)
        export_date = DAY + dt.timedelta(days=rng.randrange(-2, 4))
        name = dataset.file_name(export_date)
        malformed_names = [
            name.lower(),
            name + "\n",
            name.replace("01", "13"),
            name.replace("2025", "2024", 1),
            "x/" + name,
        ]
        file = {
            "account_id": rng.choice(ACCOUNTS + list(range(10, 20))),
            "file_name": rng.choice([name] * 30 + malformed_names),
            "content": _random_file_content(rng, dataset, export_date),
        }
        if files and rng.random() < 0.15:
            file = dict(files[-1])
            file["content"] = file["content"] and file["content"] + rng.choice(
                ["", "\n,,"]
            )
        arrived_at = _random_time(rng, 3) + dt.timedelta(
            microseconds=rng.choice([0, 0, 700_000])
        )
        files.append(file | {"version_id": version_id, "arrived_at": arrived_at})
    return files


def _random_payload(rng: Random) -> str | None:
    dataset = rng.choice([HEALTH, HEALTH, HEALTH, WORKOUTS])
    message = {
        "kind": dataset.message_kind,
        dataset.time.name: _random_time_text(rng, _random_time(rng, 4)),
    }
    message |= _random_measures(rng, dataset)
    if dataset is HEALTH:
        message["heart_rate_max_bpm"] = rng.choice([None, 60, 72.5, 255, 256])
    else:
        message |= {
            "workout_type": rng.choice(TYPES),
            "duration": rng.choice(DURATIONS),
        }
    if rng.random() < 0.4:
        message[rng.choice([*message, "note"])] = rng.choice(
            ["72", "", "NaN", True, [1], {"a": [2]}, 2.5, None]
        )
    payload = json.dumps(message, ensure_ascii=rng.random() < 0.5)
    malformed_payloads = [
        payload[:-9],
        payload + " x",
        payload * 2,
        f"[{payload}]",
        "",
        " \t",
        "null",
        None,
    ]
    return rng.choice([payload] * 30 + [f" {payload}\n"] + malformed_payloads)


def _random_records(rng: Random) -> list[dict]:
    records = []
    for record_id in rng.sample(range(5000), 900):
        message = {"account_id": rng.choice(ACCOUNTS), "value": _random_payload(rng)}
        if records and rng.random() < 0.1:
            message = rng.choice(records)
        records += [
            message | {"record_id": record_id, "arrived_at": _random_time(rng, 2)}
        ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(records)
    return records


def _random_events(rng: Random, files: list[dict]) -> list[dict]:
    events = []
    for index in range(300):
        file = rng.choice(files)
        key = rng.choice(
            [f"{file['account_id']}/{file['file_name']}"] * 5
            + [file["file_name"], "data/", None]
        )
        detail = {
            "bucket": {"name": rng.choice(["raw-zone"] * 8 + ["Raw-Zone", None])},
            "object": {"key": key},
        }
        event = {
            "event_id": f"event-{index}",
            "event_time": file["arrived_at"]
            + dt.timedelta(seconds=rng.choice([0, 0.5, -0.5, 7200])),
            "source": rng.choice(["aws.s3"] * 8 + ["other", None]),
            "detail_type": rng.choice(
                ["Object Created"] * 8 + ["Object Deleted", None]
            ),
            "version_id": rng.choice([file["version_id"]] * 8 + [-1, None]),
            "detail": rng.choice([detail] * 9 + [None]),
        }
        events += [event] * rng.choice([1, 1, 2])
    rng.shuffle(events)
    return events


def build(seed: int = 0) -> dict[InputTable, list[dict]]:
    rng = Random(seed)
    files = _files(rng)
    readings = _random_cleaned_rows(rng, HEALTH, 1800)
    sessions = _random_cleaned_rows(rng, WORKOUTS, 1000)
    accounts_to_erase = [files[0]["account_id"]] * 2 + [readings[0]["account_id"], -5]
    erasure_requests = [
        {"account_id": account_id, "requested_at": files[0]["arrived_at"]}
        for account_id in accounts_to_erase
    ]
    return dict(
        zip(
            INPUT_TABLES,
            [
                files,
                readings,
                sessions,
                _random_records(rng),
                _random_events(rng, files),
                erasure_requests,
            ],
        )
    )
