"""Streaming versions of the curated tables, built from messages instead of daily exports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulselake.datasets import DATE_PARTITION_COLUMNS, HEALTH, WORKOUTS
from pulselake.functions.sql import with_columns
from pulselake.functions.times import seconds_to_minutes, time_bucket
from pulselake.operators.cleaning import add_date_parts
from pulselake.operators.curation import (
    CURATED_SCHEMAS,
    SUMMARY_FIGURES,
    SUMMARY_MEANS,
    curate_health,
    project_workouts,
    round_numeric,
)
from pulselake.operators.messages import MESSAGE_KEY, parse_keyed_messages
from pulselake.plans.lake import Lake
from pulselake.sources.partitioned import PartitionedTable
from pulselake.sources.revised import IncrementalAggregateTable, PartialAggregate
from pulselake.streaming.runner import (
    DEFAULT_INTERVAL,
    Interval,
    aggregate_deduplicated,
    append_deduplicated,
)

# SQL types of the session measures that are summed in the workout summary.
_SUM_COLUMN_TYPES = {
    "duracao_s": "bigint",
    "energia_ativa_kcal": "double",
    "quantidade_de_passos": "bigint",
    "distancia_km": "double",
} | dict.fromkeys(SUMMARY_MEANS, "double")

_DEDUP_KEY = ("minute", *MESSAGE_KEY)


def _with_minute(rows: DataFrame) -> DataFrame:
    return with_columns(rows, minute=time_bucket("data", 60))


def live_health(lake: Lake) -> PartitionedTable:
    """Return the curated health table, with each message's ``digest`` and a ``minute`` to narrow deduplication scans."""
    return lake.table(
        "live/HealthData", f"{CURATED_SCHEMAS[HEALTH]}, digest binary, minute bigint"
    )


def curate_health_messages(
    lake: Lake, records: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append one curated row per distinct health message. The output table also serves as the deduplication state."""
    curated = curate_health(parse_keyed_messages(records, HEALTH), keep=MESSAGE_KEY)
    return append_deduplicated(
        _with_minute(curated),
        live_health(lake),
        _DEDUP_KEY,
        lake.checkpoint("health_messages"),
        interval,
    )


def live_workout_summary(lake: Lake) -> IncrementalAggregateTable:
    """Return the curated summary table, aggregated by account, day and workout type."""
    sums = {
        name: PartialAggregate(f"sum({name})", sql_type)
        for name, sql_type in _SUM_COLUMN_TYPES.items()
    }
    counts = {
        f"{name}_count": PartialAggregate(f"count({name})", "bigint")
        for name in SUMMARY_MEANS
    }
    aggregates = (
        sums | counts | {"quantidade_no_dia": PartialAggregate("count(*)", "bigint")}
    )
    key_types = {"account_id": "bigint", "tipo_de_exercicio": "string"}

    def finalize(daily_totals: DataFrame) -> DataFrame:
        means = {name: f"try_divide({name}, {name}_count)" for name in SUMMARY_MEANS}
        metrics = with_columns(
            daily_totals, duracao_min=seconds_to_minutes("duracao_s"), **means
        )
        return round_numeric(
            metrics.select(*key_types, *SUMMARY_FIGURES, *DATE_PARTITION_COLUMNS)
        )

    return lake.summed("live/Workouts", key_types, aggregates, finalize)


def summarize_workout_messages(
    lake: Lake, records: DataFrame, interval: Interval = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Aggregate each distinct workout message into the summary for its event date, however late it arrives."""
    job_name = "workout_messages"
    measure_schema = ", ".join(map(" ".join, _SUM_COLUMN_TYPES.items()))
    session_schema = (
        "account_id bigint, digest binary, minute bigint, tipo_de_exercicio string"
    )
    dedup_state = lake.table(
        f"state/{job_name}/sessions",
        f"{session_schema}, {measure_schema}, batch bigint",
    )
    workouts = parse_keyed_messages(records, WORKOUTS).filter(
        "workout_type IS NOT NULL"
    )
    sessions = add_date_parts(
        _with_minute(project_workouts(workouts, MESSAGE_KEY)), "data"
    )
    summary_input = sessions.drop("data", "duracao", "duracao_min")
    return aggregate_deduplicated(
        summary_input,
        dedup_state,
        _DEDUP_KEY,
        live_workout_summary(lake),
        lake.checkpoint(job_name),
        interval,
    )
