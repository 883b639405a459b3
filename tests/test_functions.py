"""Test scalar expressions on selected inputs. The malformed strings are synthetic."""

import csv
import datetime as dt
import io
import math
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from pulselake.datasets import HEALTH, WORKOUTS
from pulselake.functions.cells import (
    parse_number,
    parse_text,
    split_cells,
    split_lines,
    exact_bigint_or_null,
)
from pulselake.functions.headers import normalize_header_expr, normalize_header
from pulselake.functions.measures import kj_to_kcal, round_half_up
from pulselake.functions.sql import literal
from pulselake.functions.times import (
    duration_seconds,
    parse_event_time,
    add_seconds,
    seconds_between,
    time_bucket,
)
from tests.rows import parse_timestamp, table


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each key of ``cases`` to its value."""

    def assert_expression_results(expression: str, cases: dict) -> None:
        results = (
            table(spark, "x", [(case,) for case in cases])
            .selectExpr(expression)
            .collect()
        )
        assert {case: result[0] for case, result in zip(cases, results)} == cases

    return assert_expression_results


def test_literal_escapes_quotes_and_backslashes(check):
    text = r"it's a \d+ 'test' \\"
    check(f"x = {literal(text)}", {text: True, "other": False})


def test_split_lines_removes_line_endings_bom_and_empty_lines(check):
    bom = "\N{BYTE ORDER MARK}"
    cases = {
        None: [],
        "": [],
        bom: [],
        f"{bom}a\r\n\r\nb\n\nc": ["a", "b", "c"],
        " \na\rb": [" ", "a\rb"],
    }
    check(split_lines("x"), cases | {f"a\n{bom}b": ["a", f"{bom}b"]})


def test_split_cells_unquotes_without_trimming(check):
    check(
        split_cells("x"),
        {
            "a, b ,": ["a", " b ", ""],
            ",,": ["", "", ""],
            ',"a,b","say ""hi""",""': ["", "a,b", 'say "hi"', ""],
            '"""",x': ['"', "x"],
            '"cut off,x': ['"cut off', "x"],
            None: None,
        },
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_cells_round_trips_csv_writer_output(check, quoting):
    rng, cases = Random(1), {}
    for _ in range(3000):
        cells = [
            "".join(rng.choices('",, aé\\🏃', k=rng.randrange(4)))
            for _ in range(rng.randrange(1, 5))
        ]
        line = io.StringIO()
        csv.writer(line, quoting=quoting, lineterminator="").writerow(cells)
        cases[line.getvalue()] = cells
    check(split_cells("x"), cases)


def test_long_quoted_cell_is_not_truncated(check):
    check(
        f"transform({split_cells('x')}, cell -> length(cell))",
        {'"' + 'a,""' * 200_000 + '",b': [600_000, 1]},
    )


def test_parse_number_accepts_only_well_formed_finite_values(check):
    valid_cases = {"1": 1.0, "+2.": 2.0, "-.5": -0.5, "1.25e2": 125.0, "1e-999": 0.0}
    invalid_inputs = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        " 1",
        "1\n",
        "1d",
        "0x10",
        "1,5",
        ".",
        "1e",
        "٣",
    ]
    invalid_inputs.append("9" * 100_000 + "x")
    check(parse_number("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_bigint_conversion_is_exact_or_null(check):
    cases = {
        "2000.0": 2000,
        "-3": -3,
        "1e3": 1000,
        "2.5": None,
        str(2**53 - 1): 2**53 - 1,
        str(2**53): None,
    }
    check(exact_bigint_or_null(parse_number("x")), cases | {"1e300": None})


def test_null_tokens_require_exact_match(check):
    null_cases = dict.fromkeys([None, "", "NA", "N/A", "NaN", "nan", "null", "NULL"])
    check(parse_text("x"), null_cases | {"na": "na", " NA": " NA", "None": "None"})


def test_parse_event_time_preserves_wall_clock_time(check):
    valid_cases = {
        "2025-01-30": "2025-01-30",
        "2025-01-30T07:00": "2025-01-30 07:00",
        "2025-01-30 23:30:00 -0300": "2025-01-30 23:30",
        "2025-01-30 23:30 +9999": "2025-01-30 23:30",
        "2025-03-09 02:30:00": "2025-03-09 02:30",
        "2024-02-29 23:59:59": "2024-02-29 23:59:59",
    }
    invalid_inputs = [
        "junk",
        "2025-02-29",
        "0000-01-01",
        "2025-1-30",
        "2025-01-30 24:00",
        "2025-01-30 07:00:60",
        None,
    ]
    invalid_inputs += [
        "2025-01-30 -0300",
        "2025-01-30 07",
        "2025-01-30 07:00:00.5",
        "2025-01-30 07:00Z",
        "2025-01-30\n",
    ]
    check(
        parse_event_time("x"),
        {text: parse_timestamp(time) for text, time in valid_cases.items()}
        | dict.fromkeys(invalid_inputs),
    )


def test_explicit_time_format_is_parsed_strictly(check):
    invalid_inputs = [
        "2/01/2025 03:04:05",
        "31/02/2025 03:04:05",
        "02/01/2025 24:00:00",
        "02/01/2025",
        "2025-01-02 03:04:05",
    ]
    cases = {
        "02/01/2025 03:04:05": parse_timestamp("2025-01-02 03:04:05")
    } | dict.fromkeys(invalid_inputs)
    check(parse_event_time("x", "dd/MM/yyyy HH:mm:ss"), cases)
    check(
        parse_event_time("x", "MM.dd.yyyy"),
        {"02.01.2025": parse_timestamp("2025-02-01"), "02x01x2025": None},
    )
    with pytest.raises(ValueError, match="yyyy"):
        parse_event_time("x", "dd/MM")


def test_durations_require_hours_minutes_and_seconds(check):
    valid_cases = {
        "23:59:59": 86_399,
        "25:00:00": 90_000,
        "0:30:00": 1800,
        "999999:00:01": 3_599_996_401,
    }
    invalid_inputs = [
        None,
        "",
        "30:00",
        "00:61:00",
        "00:10:00 ",
        "-00:10:00",
        "1000000:00:00",
        "45 min",
        "0:1:00",
    ]
    check(duration_seconds("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_time_arithmetic_ignores_daylight_saving(check):
    before_dst_gap = "TIMESTAMP_NTZ '2025-03-09 01:30:00'"
    check(add_seconds(before_dst_gap, "x"), {3600: parse_timestamp("2025-03-09 02:30")})
    cases = {
        parse_timestamp("2025-03-09 03:30"): 7200,
        parse_timestamp("2025-03-09 01:29:59.5"): -1,
    }
    check(seconds_between(before_dst_gap, "x"), cases)


def test_time_bucket_floors_pre_epoch_timestamps(check):
    days = {
        parse_timestamp("1969-12-31 23:59:59.9"): dt.date(1969, 12, 31),
        parse_timestamp("1970-01-01"): dt.date(1970, 1, 1),
    }
    check(
        time_bucket("x", 86_400),
        {time: day.toordinal() - 1 for time, day in days.items()},
    )


def test_kj_to_kcal_uses_published_conversion_factor(check):
    check(round_half_up(kj_to_kcal("x")), {4184.0: 999.98, None: None})


def test_round_half_up_matches_decimal_rounding_of_float_repr(check):
    rng = Random(1)
    ties = [
        rng.randrange(-(10**digits), 10**digits) / 200
        for digits in range(2, 15)
        for _ in range(150)
    ]
    adjacent_floats = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    numbers = [1.005, 2.675, -1.005, 1e15 + 0.125, 5e-324, *ties, *adjacent_floats]
    numbers += [rng.uniform(-1e4, 1e4) for _ in range(2000)]
    check(
        round_half_up("x"),
        {
            x: float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for x in numbers
        },
    )


def test_round_half_up_preserves_extreme_values_and_avoids_negative_zero(check):
    check(
        f"string({round_half_up('x')})",
        {-0.001: "0.0", 1e308: "1.0E308", math.inf: "Infinity"},
    )


def test_python_and_sql_header_normalization_match(check):
    cases = {
        "A + B (km/hr)": "a__b_kmhr",
        "a_b": "ab",
        " Skin\t(°C) ": "_skin\tc_",
        "Água\N{NO-BREAK SPACE}I": "gua\N{NO-BREAK SPACE}i",
        "(%)": "",
    }
    assert {header: normalize_header(header) for header in cases} == cases
    check(normalize_header_expr("x"), cases)


def test_dataset_columns_use_normalized_headers():
    assert "walking__running_distance_km" in HEALTH.columns
    assert "intensity_kcalhrkg" in WORKOUTS.columns
