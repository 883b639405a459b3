"""Tests for message validation and field parsing. All payloads, including malformed ones, are synthetic."""

import json
from random import Random

from pulselake.datasets import HEALTH, WORKOUTS
from pulselake.operators.messages import validate_records, parse_messages
from pulselake.sources.tables import STREAM_RECORDS
from tests.rows import parse_timestamp, make_df, make_record, values

MESSAGE = '{"kind":"health","date":"2025-01-30"}'


def build_message_with_fields(fields: str) -> str:
    return f"{MESSAGE[:-1]},{fields}}}"


PAYLOADS = {
    None: [
        MESSAGE,
        f" \t{MESSAGE}\r\n",
        MESSAGE.replace("h", "\\u" + "0068"),
        build_message_with_fields('"active_energy_kj":"many"'),
        build_message_with_fields('"app":{"a":1,"a":2}'),
        build_message_with_fields('"_seal":"x"'),
        build_message_with_fields(f'"note":"{"long " * 200_000}"'),
    ],
    "empty": [None, "", " \t\r\n"],
    "not_object": [
        "null",
        "7",
        '"text"',
        f"[{MESSAGE}]",
        MESSAGE[:-1],
        MESSAGE[:-5],
        MESSAGE + " x",
        MESSAGE + "]",
        MESSAGE + "}",
        MESSAGE + ",",
        MESSAGE * 2,
        f"{MESSAGE},{MESSAGE}",
        MESSAGE + ',{"_seal":0}]',
        MESSAGE.replace('"', "'"),
        "\N{BYTE ORDER MARK}" + MESSAGE,
        "\N{NO-BREAK SPACE}",
        build_message_with_fields(""),
        build_message_with_fields('"active_energy_kj":NaN'),
        build_message_with_fields('"active_energy_kj":01'),
        build_message_with_fields('"active_energy_kj":[1,]'),
        build_message_with_fields('"note":"a\tb"'),
        build_message_with_fields('"note":"a\\qb"'),
    ],
    "unknown_kind": [
        "{}",
        '{"kind":null}',
        '{"kind":["health"]}',
        '{"kind":"Health"}',
        '{"Kind":"health"}',
    ],
    "bad_time": [
        '{"kind":"health"}',
        '{"kind":"health","date":20250130}',
        '{"kind":"health","date":"2025-02-30"}',
        '{"kind":"workout","date":"2025-01-30"}',
    ],
}


def test_validation_reports_first_matching_failure_reason(spark):
    cases = list(
        enumerate(
            (reason, payload)
            for reason, payloads in PAYLOADS.items()
            for payload in payloads
        )
    )
    records_df = make_df(
        spark,
        STREAM_RECORDS,
        [make_record(record_id, payload) for record_id, (_, payload) in cases],
    )
    assert values(validate_records(records_df), "record_id", "reason") == [
        (record_id, reason) for record_id, (reason, _) in cases
    ]
    valid_ids = [(record_id,) for record_id, (reason, _) in cases if reason is None]
    assert values(parse_messages(records_df, HEALTH), "record_id") == valid_ids


def test_object_validation_matches_strict_json_parser_on_fuzzed_payloads(spark):
    rng = Random(1)
    valid_payload = build_message_with_fields(
        '"heart_rate_max_bpm":-7.5e1,"app":{"tags":["a\\n",null,true]},"start":"x"'
    )

    def fuzz_payload() -> str:
        text = valid_payload
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(text) + 1)
            insertion = rng.choice(["", *'{}[]",:\\ \t\n0.e-/'])
            delete_count = rng.choice([0, 1, 1, 9])
            text = text[:position] + insertion + text[position + delete_count :]
        return text

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    records_df = make_df(
        spark,
        STREAM_RECORDS,
        [make_record(record_id, fuzz_payload()) for record_id in range(50_000)],
    )
    results = values(validate_records(records_df), "value", "reason")
    assert [
        value
        for value, reason in results
        if is_json_object(value) == (reason == "not_object")
    ] == []


def test_type_mismatch_nulls_only_the_invalid_field(spark):
    invalid_numbers = [
        '"72"',
        '""',
        '"NaN"',
        "true",
        "[1]",
        '{"a":[1]}',
        "null",
        "1e999",
    ]
    payloads = [
        build_message_with_fields(
            f'"heart_rate_max_bpm":{value},"heart_rate_min_bpm":5e1'
        )
        for value in invalid_numbers
    ]
    messages_df = parse_messages(
        make_df(
            spark, STREAM_RECORDS, [make_record(1, payload) for payload in payloads]
        ),
        HEALTH,
    )
    assert values(messages_df, "heart_rate_max_bpm", "heart_rate_min_bpm") == [
        (None, 50)
    ] * len(payloads)


def test_valid_messages_parse_regardless_of_nesting_depth_or_token_length(spark):
    nested_array = "[" * 100_000 + "]" * 100_000
    long_key = "n" * 60_000
    format_workout = '{{{},"kind":"workout","start":"2025-01-30","duration":"a\\":[b","distance_km":5}}'.format
    valid_fields = [
        f'"app":{nested_array}',
        f'"workout_type":{nested_array}',
        '"app":' + '{"a":' * 1_100 + "1" + "}" * 1_100,
        f'"step_count":{"9" * 1_200}',
        f'"workout_type":0.{"9" * 1_200}',
        f'"{long_key}" : 1',
        f'"app":{{"{long_key}":"x"}}',
    ]
    malformed_fields = [
        f'"app":{nested_array[:-1]}',
        f'"app":[{nested_array},]',
        f'"app":0{"9" * 1_200}',
        f'"{long_key}\\q":1',
        '"a\tb":[]',
    ]
    records_df = make_df(
        spark,
        STREAM_RECORDS,
        [
            make_record(*case)
            for case in enumerate(map(format_workout, valid_fields + malformed_fields))
        ],
    )
    expected_reasons = [None] * len(valid_fields) + ["not_object"] * len(
        malformed_fields
    )
    assert values(validate_records(records_df), "record_id", "reason") == list(
        enumerate(expected_reasons)
    )
    parsed_rows = values(
        parse_messages(records_df, WORKOUTS),
        "workout_type",
        "step_count",
        "duration",
        "distance_km",
    )
    assert parsed_rows == [(None, None, 'a":[b', 5)] * len(valid_fields)


def test_workout_text_fields_must_be_strings_and_step_count_integral(spark):
    base_message = {"kind": "workout", "start": "2025-01-30T07:00 +0900"}
    records = [
        make_record(
            1,
            base_message
            | {"workout_type": 'Dança "A"', "duration": "", "step_count": 2000.0},
        ),
        make_record(
            2,
            base_message | {"workout_type": 5, "duration": {"h": 1}, "step_count": 2.5},
        ),
        make_record(3, MESSAGE),
    ]
    messages_df = parse_messages(make_df(spark, STREAM_RECORDS, records), WORKOUTS)
    assert values(
        messages_df, "record_id", "start", "workout_type", "duration", "step_count"
    ) == [
        (1, parse_timestamp("2025-01-30 07:00"), 'Dança "A"', "", 2000),
        (2, parse_timestamp("2025-01-30 07:00"), None, None, None),
    ]
