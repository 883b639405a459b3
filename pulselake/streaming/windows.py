"""Event-time aggregations of streaming health messages: sliding windows, wear sessions and workouts.

Each job stores deduplicated records under ``state/``, partitioned by event date. Windows and sessions are
updated incrementally from each batch's new records. Only workouts that the batch may affect are recomputed.
"""

import datetime as dt
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulselake.datasets import DATE_PARTITION_COLUMNS, HEALTH, WORKOUTS
from pulselake.functions.measures import heart_rate_midpoint, kj_to_kcal
from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.functions.times import duration_seconds, add_seconds, time_bucket
from pulselake.operators.cleaning import add_date_parts
from pulselake.operators.intervals import Rollup, aggregate_within
from pulselake.operators.lookup import skew_aware_join
from pulselake.operators.messages import parse_messages
from pulselake.plans.lake import Lake
from pulselake.sources.partitioned import (
    Partition,
    PartitionedTable,
    day_partition,
    filter_by_min_max,
)
from pulselake.sources.revised import (
    MergeOnReadTable,
    IncrementalAggregateTable,
    PartialAggregate,
)
from pulselake.sources.workspace import materialized
from pulselake.streaming.runner import (
    DEFAULT_INTERVAL,
    Interval,
    aggregate_deduplicated,
    for_each_batch,
)

_WINDOW, _SLIDE = "15 minutes", "5 minutes"
_SESSION_GAP_SECONDS = 15 * 60

_READING_MEASURES = ("heart_rate_max_bpm", "heart_rate_min_bpm", "active_energy_kj")
_WORKOUT_COLUMNS = (
    "record_id bigint, account_id bigint, workout_type string, start timestamp_ntz"
)

# Workouts are partitioned by start date. Those that extend beyond the next day go in this partition instead.
_MULTI_DAY_PARTITION: Partition = (None, None, None)


def _parse_readings(records: DataFrame) -> DataFrame:
    messages = parse_messages(records, HEALTH).select(
        "record_id", "account_id", "date", *_READING_MEASURES
    )
    return add_date_parts(messages, "date")


def _stored_readings(
    lake: Lake, job_name: str, *extra_columns: str
) -> PartitionedTable:
    columns = ", ".join(
        [*(f"{name} double" for name in _READING_MEASURES), *extra_columns]
    )
    return lake.table(
        f"state/{job_name}/readings",
        f"record_id bigint, account_id bigint, date timestamp_ntz, {columns}",
    )


def heart_rate_windows(lake: Lake) -> IncrementalAggregateTable:
    """Return the table of per-account metrics over 15-minute windows that slide every 5 minutes.

    ``midpoints`` is the weight used to merge partial means.
    """
    midpoint = heart_rate_midpoint()
    aggregates = {
        "messages": PartialAggregate("count(*)", "bigint"),
        "peak_bpm": PartialAggregate("max(heart_rate_max_bpm)", merged="max({})"),
        "mean_mid_bpm": PartialAggregate(
            f"avg({midpoint})", merged="try_divide(sum({} * midpoints), sum(midpoints))"
        ),
        "active_kcal": PartialAggregate(kj_to_kcal("sum(active_energy_kj)")),
        "midpoints": PartialAggregate(f"count({midpoint})", "bigint"),
    }
    return lake.summed(
        "live/heart_rate_windows",
        {"account_id": "bigint", "window_start": "timestamp_ntz"},
        aggregates,
    )


def slide_heart_rate(
    lake: Lake, records: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Incrementally update ``heart_rate_windows``.

    A day's last windows cross midnight, so the next day's first readings are stored in both date partitions.
    """
    job_name = "heart_rate_windows"
    dedup_table = _stored_readings(lake, job_name, "batch bigint")
    aggregate_table = heart_rate_windows(lake)

    def assign_windows(readings: DataFrame) -> DataFrame:
        windowed_df = readings.withColumn(
            "window_start", F.window("date", _WINDOW, _SLIDE).start
        )
        return windowed_df.filter("day(window_start) = day")

    window_days = f"array_distinct(array(date(date), date(date - INTERVAL {_WINDOW} + INTERVAL {_SLIDE})))"
    readings = with_columns(
        _parse_readings(records), window_day=f"explode({window_days})"
    )
    readings_by_window_day = add_date_parts(readings, "window_day").drop("window_day")
    return aggregate_deduplicated(
        readings_by_window_day,
        dedup_table,
        ["record_id", "day"],
        aggregate_table,
        lake.checkpoint(job_name),
        interval,
        assign_windows,
    )


def _wear_slots_table(lake: Lake) -> IncrementalAggregateTable:
    """Return the table of partial wear sessions, aggregated into time buckets the length of the session gap."""
    aggregates = {
        "first_time": PartialAggregate("min(date)", "timestamp_ntz", "min({})"),
        "last_time": PartialAggregate("max(date)", "timestamp_ntz", "max({})"),
        "messages": PartialAggregate("count(*)", "bigint"),
        "active_kj": PartialAggregate("sum(active_energy_kj)"),
    }
    return lake.summed(
        "live/worn_slots", {"account_id": "bigint", "slot": "bigint"}, aggregates
    )


def _merge_spans(spans: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge disjoint spans separated by no more than the session gap. An account has at most 96 spans per day."""
    window_spec = f"PARTITION BY {', '.join(group_keys)} ORDER BY first_time"
    session_cutoff = add_seconds(
        f"lag(last_time) OVER ({window_spec})", str(_SESSION_GAP_SECONDS)
    )
    flagged_spans = with_columns(
        spans, opens=f"if(first_time <= {session_cutoff}, 0, 1)"
    )
    sessions = with_columns(
        flagged_spans, session=f"sum(opens) OVER ({window_spec})"
    ).groupBy(*group_keys, "session")
    agg_exprs = aliased_columns(
        first_time="min(first_time)",
        last_time="max(last_time)",
        messages="sum(messages)",
        active_kj="sum(active_kj)",
    )
    return sessions.agg(*agg_exprs).drop("session")


def track_wear(
    lake: Lake, records: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Incrementally update the aggregates behind ``wear_sessions``. A late message may merge two sessions.

    Time buckets are the length of the session gap, so messages in the same bucket always share a session.
    Each bucket can therefore be reduced by plain aggregation, and only buckets are sorted, never messages.
    """
    job_name = "wear"
    dedup_table = _stored_readings(lake, job_name, "slot bigint", "batch bigint")
    readings = with_columns(
        _parse_readings(records), slot=time_bucket("date", _SESSION_GAP_SECONDS)
    )
    return aggregate_deduplicated(
        readings,
        dedup_table,
        ["record_id"],
        _wear_slots_table(lake),
        lake.checkpoint(job_name),
        interval,
    )


def wear_sessions(lake: Lake) -> DataFrame:
    """Return each account's wear sessions. A session ends after more than 15 minutes without a message."""
    sessions = _merge_spans(
        _merge_spans(
            _wear_slots_table(lake).read(), ["account_id", *DATE_PARTITION_COLUMNS]
        ),
        ["account_id"],
    )
    return with_columns(sessions, active_kcal=kj_to_kcal("active_kj")).drop("active_kj")


def workout_heart_rates(lake: Lake) -> MergeOnReadTable:
    """Return the table of heart rate metrics during workouts, with one row per workout message of known duration."""
    metric_columns = "readings bigint, peak_bpm double, mean_bpm double"
    return lake.revised(
        "live/workout_heart_rate",
        f"{_WORKOUT_COLUMNS}, {metric_columns}",
        ["record_id"],
    )


def join_workout_heart_rate(
    lake: Lake, records: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Upsert into ``workout_heart_rates``, whether a workout arrives before or after its readings."""
    job_name = "workout_heart_rate"
    readings_table = _stored_readings(lake, job_name, "minute bigint")
    workouts_table = lake.table(
        f"state/{job_name}/workouts", f"{_WORKOUT_COLUMNS}, end_time timestamp_ntz"
    )

    def update_workouts(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = _parse_readings(batch_df).filter(
            "heart_rate_max_bpm IS NOT NULL"
        )
        new_workouts = _timed_workouts(batch_df)
        new_readings = with_columns(new_readings, minute=time_bucket("date", 60))
        candidate_partitions = _candidate_workout_partitions(
            readings_table.append_unseen(new_readings, ["record_id"])
        )
        candidate_partitions |= workouts_table.append_unseen(
            new_workouts, ["record_id"]
        )
        event_times = new_readings.select("account_id", "date").union(
            new_workouts.select("account_id", "start")
        )
        time_ranges = event_times.groupBy("account_id").agg(
            *aliased_columns(earliest="min(date)", latest="max(date)")
        )
        overlapping_df = skew_aware_join(
            workouts_table.read(candidate_partitions), time_ranges, ["account_id"]
        ).filter("start <= latest AND end_time >= earliest")
        with materialized(
            add_date_parts(overlapping_df.drop("earliest", "latest"), "start")
        ) as affected_workouts:
            minute_bounds = (
                time_bucket(column, 60) for column in ("start", "end_time")
            )
            candidate_readings = filter_by_min_max(
                readings_table.read(
                    _overlapping_reading_partitions(readings_table, affected_workouts)
                ),
                affected_workouts,
                "minute",
                *minute_bounds,
            )
            workout_heart_rates(lake).revise(
                _with_heart_rates(affected_workouts, candidate_readings), batch_id
            )

    return for_each_batch(records, update_workouts, lake.checkpoint(job_name), interval)


def _timed_workouts(records: DataFrame) -> DataFrame:
    end_time_columns = aliased_columns(
        end_time=add_seconds("start", duration_seconds("duration"))
    )
    workouts = parse_messages(records, WORKOUTS).select(
        "record_id", "account_id", "workout_type", "start", *end_time_columns
    )
    partition_date = "if(datediff(end_time, start) > 1, NULL, start)"
    timed_df = with_columns(
        workouts.filter("end_time IS NOT NULL"), stored_day=partition_date
    )
    return add_date_parts(timed_df, "stored_day").drop("stored_day")


def _candidate_workout_partitions(days: set[Partition]) -> set[Partition]:
    """Return the partitions that may contain a workout overlapping any of ``days``."""
    previous_days = {
        day_partition(dt.date(*day) - dt.timedelta(days=1))
        for day in days
        if dt.date(*day) > dt.date.min
    }
    return days | previous_days | {_MULTI_DAY_PARTITION}


def _overlapping_reading_partitions(
    readings_table: PartitionedTable, workouts: DataFrame
) -> set[Partition]:
    """Return the date partitions that overlap ``workouts``, listing only each date range's common partition prefix."""
    date_ranges = workouts.groupBy(*DATE_PARTITION_COLUMNS).agg(
        F.expr("max(struct(year(end_time), month(end_time), day(end_time)))")
    )
    days = set()
    for *start_day, end_day in date_ranges.collect():
        common_prefix = takewhile(
            lambda level: level[1] == level[2],
            zip(DATE_PARTITION_COLUMNS, start_day, end_day),
        )
        candidate_partitions = readings_table.partitions(
            **{name: value for name, value, _ in common_prefix}
        )
        days |= {
            day
            for day in candidate_partitions
            if tuple(start_day) <= day <= tuple(end_day)
        }
    return days


def _with_heart_rates(workouts: DataFrame, readings: DataFrame) -> DataFrame:
    rollups = {
        "readings": Rollup("sum", "1"),
        "peak_bpm": Rollup("max", "heart_rate_max_bpm"),
        "total_bpm": Rollup("sum", "heart_rate_max_bpm"),
    }
    joined_df = aggregate_within(workouts, readings, rollups)
    metrics_df = with_columns(
        joined_df, readings="coalesce(readings, 0)", mean_bpm="total_bpm / readings"
    )
    return metrics_df.drop("end_time", "total_bpm")


def result_tables(lake: Lake) -> list[MergeOnReadTable]:
    """Return the output tables maintained by this module's jobs."""
    return [
        heart_rate_windows(lake),
        _wear_slots_table(lake),
        workout_heart_rates(lake),
    ]
