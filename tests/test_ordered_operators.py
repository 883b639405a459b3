"""Tests for running aggregates and range joins against Python loops, using timestamps near bucket boundaries."""

import datetime as dt
from random import Random

import pytest

from pulselake.functions.sql import with_columns
from pulselake.operators.intervals import (
    Rollup,
    aggregate_within,
    first_within,
    merge_overlaps,
)
from pulselake.operators.running import add_running_aggregate, cumulative_counts
from tests.rows import table, values


def generate_boundary_timestamp(rng: Random) -> dt.datetime:
    """Return a random timestamp near the Unix epoch, at or close to a day, hour or five-minute boundary."""
    coarse_offset = dt.timedelta(
        days=rng.randrange(-3, 3), hours=rng.choice([0, 0, 1, 2, 22])
    )
    fine_offset = dt.timedelta(
        minutes=rng.choice([0, 0, 1, 5, 55]),
        microseconds=rng.choice([0, 0, 1, -1, 10**6]),
    )
    return dt.datetime(1970, 1, 1) + coarse_offset + fine_offset


@pytest.fixture
def points() -> list[tuple]:
    rng = Random(1)
    return [
        (rng.randrange(2), generate_boundary_timestamp(rng), rng.randrange(100))
        for _ in range(1500)
    ]


@pytest.fixture
def intervals() -> list[tuple]:
    rng = Random(2)
    random_intervals = {
        (
            rng.randrange(3),
            *sorted(
                [generate_boundary_timestamp(rng), generate_boundary_timestamp(rng)]
            ),
        )
        for _ in range(1500)
    }
    return sorted(
        random_intervals | {(0, dt.datetime(1900, 1, 1), dt.datetime(2014, 1, 1))}
    )


@pytest.mark.parametrize(("name", "function"), [("sum", sum), ("max", max)])
def test_bucketed_running_aggregate_matches_single_pass(spark, name, function):
    rng = Random(3)
    keys = [1, 1, 2, None]
    numbers = [None, *range(-5, 99)]
    rows = [
        (rng.choice(keys), position, rng.choice(numbers))
        for position in range(0, 900, 3)
    ]

    def aggregate_preceding(key: int | None, end_position: int) -> int | None:
        non_null_values = [
            value
            for row_key, position, value in rows
            if row_key == key and position < end_position and value is not None
        ]
        return function(non_null_values) if non_null_values else None

    bucketed_df = with_columns(
        table(spark, "key place value", rows), stretch="place div 20"
    )
    result = add_running_aggregate(
        bucketed_df, name, "value", keys=["key"], order=["place"]
    )
    expected = [
        (position, aggregate_preceding(key, position), aggregate_preceding(key, 900))
        for key, position, _ in rows
    ]
    assert values(result, "place", "earlier", "overall") == expected


def test_cumulative_counts_handle_extreme_magnitudes(spark):
    numbers = [-1e300, -5.0, -5.0, -0.0, 0.0, 1e-300, 1e-9, 60.0, 60.001, 60.001, 1e300]
    counts_df = cumulative_counts(
        table(spark, "key x", [(1, number) for number in [*numbers, None]]),
        ["key"],
        "x",
    )
    expected = [
        (1, x, numbers.count(x), sum(y < x for y in numbers), len(numbers))
        for x in sorted(set(numbers))
    ]
    assert values(counts_df) == expected


def test_aggregate_within_includes_exactly_the_points_in_each_interval(
    spark, points, intervals
):
    def aggregate_interval(account: int, start: dt.datetime, end: dt.datetime) -> tuple:
        matched_values = [
            value
            for point_account, timestamp, value in points
            if point_account == account and start <= timestamp < end
        ]
        return (
            (sum(matched_values), max(matched_values))
            if matched_values
            else (None, None)
        )

    result = aggregate_within(
        table(spark, "account_id start end_time", intervals),
        table(spark, "account_id date value", [*points, (0, None, 1)]),
        {"total": Rollup("sum", "value"), "peak": Rollup("max", "value")},
    )
    assert values(result) == [
        (*interval, *aggregate_interval(*interval)) for interval in intervals
    ]


def test_first_within_returns_earliest_point_within_tolerance(spark, points, intervals):
    sparse_points = points[:150]
    probes = sorted({interval[:2] for interval in intervals})

    def find_first_point(account: int, start: dt.datetime) -> tuple:
        end = start + dt.timedelta(hours=2)
        candidates = (
            (timestamp, value)
            for point_account, timestamp, value in sparse_points
            if point_account == account and start <= timestamp <= end
        )
        return min(candidates, default=(None, None))

    probes_df = table(spark, "account_id since", probes)
    points_df = table(spark, "account_id date value", sparse_points)
    result = first_within(
        probes_df, points_df, since="since", seconds=7200, value="value"
    )
    assert values(result) == [(*probe, *find_first_point(*probe)) for probe in probes]


def test_merges_overlapping_but_not_adjacent_intervals(spark):
    rng = Random(4)
    starts = [(rng.randrange(4), generate_boundary_timestamp(rng)) for _ in range(600)]
    duration_minutes = [1, 4, 5, 60] * 25 + [1500]
    intervals = [
        (account, start, start + dt.timedelta(minutes=rng.choice(duration_minutes)))
        for account, start in starts
    ]
    expected = []
    for account, start, end in sorted(intervals):
        if expected and expected[-1][0] == account and start < expected[-1][2]:
            expected[-1] = (
                account,
                expected[-1][1],
                max(end, expected[-1][2]),
                expected[-1][3] + 1,
            )
        else:
            expected.append((account, start, end, 1))
    merged_df = merge_overlaps(
        table(spark, "account_id start end_time", intervals),
        {"members": Rollup("sum", "1")},
    )
    assert values(merged_df) == expected
