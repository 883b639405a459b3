"""Range joins and interval merges that scale linearly even when the data is skewed toward one account."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.functions.times import (
    MICROS_PER_SECOND,
    wall_clock_micros,
    add_seconds,
    time_bucket,
)
from pulselake.operators.lookup import skew_aware_join
from pulselake.operators.running import add_running_aggregate, add_range_buckets

# Hierarchical time bucket widths, in microseconds: one microsecond, minute, hour, day, and effectively unbounded.
_BUCKET_WIDTHS = (
    1,
    60 * MICROS_PER_SECOND,
    3600 * MICROS_PER_SECOND,
    86_400 * MICROS_PER_SECOND,
    2**60,
)

# Each bitmask has one bit per half hour of a day. Days _MASK_DAYS apart share a mask, which adds a few false
# positives for the exact check to remove, but caps the number of masks for an interval that spans decades.
_MASK_BITS = 48
_MASK_DAYS = 512


class Rollup(NamedTuple):
    """An aggregate ``function(value)`` whose partial results can be re-aggregated: sum, min or max."""

    function: str
    value: str


def _prefilter_points(
    points: DataFrame, intervals: DataFrame, since: str, until: str
) -> DataFrame:
    """Drop points whose half-hour bucket overlaps none of their account's intervals, typically the majority.

    Intervals are aggregated into one bitmask per account and day, so each point joins to at most one row.
    """
    first_bucket, last_bucket, point_bucket = (
        time_bucket(ts, 86_400 // _MASK_BITS) for ts in (since, until, "date")
    )
    first_day = f"first div {_MASK_BITS}"
    last_day = f"last div {_MASK_BITS}"
    interval_days = intervals.select(
        "account_id", *aliased_columns(first=first_bucket, last=last_bucket)
    ).selectExpr(
        "*",
        f"explode(sequence({first_day}, least({last_day}, {first_day} + {_MASK_DAYS}))) AS day",
    )
    low_bit = f"greatest(first - day * {_MASK_BITS}, 0)"
    high_bit = f"least(last - day * {_MASK_BITS}, {_MASK_BITS - 1})"
    mask_expr = f"(2L << int({high_bit})) - (1L << int({low_bit}))"
    masks = interval_days.groupBy(
        "account_id", *aliased_columns(_day=f"day % {_MASK_DAYS}")
    ).agg(*aliased_columns(_mask=f"bit_or({mask_expr})"))
    bucketed_points = with_columns(
        points,
        _day=f"{point_bucket} div {_MASK_BITS} % {_MASK_DAYS}",
        _bit=f"int({point_bucket} % {_MASK_BITS})",
    )
    candidates = skew_aware_join(bucketed_points, masks, ["account_id", "_day"]).filter(
        "bit_get(_mask, _bit) = 1"
    )
    return candidates.drop("_day", "_bit", "_mask")


def aggregate_within(
    intervals: DataFrame, points: DataFrame, rollups: Mapping[str, Rollup]
) -> DataFrame:
    """Compute ``rollups`` over the account's points in each distinct interval; null if there are none.

    Intervals have ``account_id``, ``start`` (inclusive) and ``end_time`` (exclusive).
    Points have ``account_id`` and ``date``.

    Intervals are never joined to raw points. Points are pre-aggregated into hierarchical time buckets,
    and each interval matches the largest buckets it fully contains. The parent of such a bucket contains
    an endpoint of the interval, which allows an equi-join. The work per interval is therefore bounded by
    the bucket hierarchy, regardless of how many points and other intervals the account has.
    """
    width_pairs = ", ".join(
        f"struct({width}L, {parent_width}L)"
        for width, parent_width in zip(_BUCKET_WIDTHS, _BUCKET_WIDTHS[1:])
    )
    explode_levels = f"inline(array({width_pairs})) AS (width, wider)"
    agg_columns = aliased_columns(
        **{name: f"{rollup.function}({name})" for name, rollup in rollups.items()}
    )

    value_columns = aliased_columns(
        instant=wall_clock_micros("date"),
        **{name: rollup.value for name, rollup in rollups.items()},
    )
    bucket_key = aliased_columns(
        cell_account="account_id",
        cell_width="width",
        cell_parent="instant div wider",
        cell="instant div width",
    )
    point_values = _prefilter_points(points, intervals, "start", "end_time").select(
        "account_id", *value_columns
    )
    buckets = (
        point_values.selectExpr("*", explode_levels)
        .groupBy(*bucket_key)
        .agg(*agg_columns)
    )

    probes = (
        with_columns(
            intervals,
            since=wall_clock_micros("start"),
            until=wall_clock_micros("end_time"),
        )
        .selectExpr("*", explode_levels)
        .filter("width = 1 OR width <= until - since")
        .selectExpr(
            "*",
            "explode(array_distinct(array(since div wider, until div wider))) AS parent",
        )
    )
    is_largest_contained_bucket = F.expr(
        """parent = cell_parent AND width = cell_width AND account_id = cell_account
           AND cell * width >= since AND (cell + 1) * width <= until
           AND NOT (parent * wider >= since AND (parent + 1) * wider <= until)"""
    )
    # Spark underestimates the size of the exploded buckets, so hint a sort-merge join to prevent a broadcast.
    return (
        probes.join(buckets.hint("merge"), is_largest_contained_bucket, "left")
        .groupBy(*intervals.columns)
        .agg(*agg_columns)
    )


def first_within(
    probes: DataFrame, points: DataFrame, *, since: str, seconds: int, value: str
) -> DataFrame:
    """Forward as-of join: match each distinct probe to its account's first point in ``[since, since + seconds]``.

    Points have ``account_id``, ``date`` and the column named by ``value``. The last two are added to the
    result, and are null if no point matches. Timestamp ties are broken by the smallest value.

    Probes and points are unioned and sorted within time buckets as wide as the search range. Each probe
    checks its own bucket and the next, so probe-point pairs are never generated.
    """
    until = add_seconds(since, str(seconds))
    deduplicated_points = (
        _prefilter_points(points, probes, since, until)
        .groupBy("account_id", "date")
        .agg(F.min(value).alias(value))
    )
    bucketed_points = deduplicated_points.select(
        "account_id",
        *aliased_columns(
            _time="date",
            _slot=time_bucket("date", seconds),
            _point=f"struct(date, {value})",
        ),
    )
    probe_bucket = time_bucket(since, seconds)
    bucketed_probes = probes.selectExpr(
        "*",
        f"{since} AS _time",
        f"explode(array({probe_bucket}, {probe_bucket} + 1)) AS _slot",
    )
    descending_window = "PARTITION BY _slot, account_id ORDER BY _time DESC, _point IS NULL ROWS UNBOUNDED PRECEDING"
    with_next_point = with_columns(
        bucketed_probes.unionByName(bucketed_points, allowMissingColumns=True),
        _next=f"last(_point, true) OVER ({descending_window})",
    )
    first_in_range = f"min(_next) FILTER (WHERE _next.date <= {until})"
    nearest = (
        with_next_point.filter("_point IS NULL")
        .groupBy(*probes.columns)
        .agg(*aliased_columns(_next=first_in_range))
    )
    return nearest.select(*probes.columns, "_next.*")


def merge_overlaps(intervals: DataFrame, rollups: Mapping[str, Rollup]) -> DataFrame:
    """Merge each account's overlapping intervals into blocks (gaps and islands) and compute ``rollups`` per block.

    Intervals have ``account_id``, ``start`` and a later ``end_time``; adjacent intervals are not merged.
    A block starts at an interval that overlaps no earlier one, and includes all intervals until the next block.
    """
    agg_columns = aliased_columns(
        end_time="max(end_time)",
        **{name: f"{rollup.function}({name})" for name, rollup in rollups.items()},
    )
    interval_values = with_columns(
        intervals, **{name: rollup.value for name, rollup in rollups.items()}
    )
    intervals_by_start = interval_values.groupBy("account_id", "start").agg(
        *agg_columns
    )

    window_kwargs = {"keys": ["account_id"], "order": ["start"]}
    with_previous_end = add_running_aggregate(
        add_range_buckets(intervals_by_start, **window_kwargs),
        "max",
        "end_time",
        **window_kwargs,
    )
    with_block_starts = with_columns(
        with_previous_end, opening="if(earlier > start, NULL, start)"
    ).drop("earlier", "overall")
    forward_filled = add_running_aggregate(
        with_block_starts, "max", "opening", **window_kwargs
    )
    blocks = forward_filled.groupBy(
        "account_id", *aliased_columns(block_start="coalesce(opening, earlier)")
    ).agg(*agg_columns)
    return blocks.withColumnRenamed("end_time", "block_end")
