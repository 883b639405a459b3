"""Transform cleaned rows into the curated tables. Their Portuguese column names are the public interface."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FractionalType

from pulselake.datasets import DATE_PARTITION_COLUMNS, HEALTH, WORKOUTS, Dataset
from pulselake.functions.measures import (
    energy_expenditure,
    heart_rate_midpoint,
    kj_to_kcal,
    round_half_up,
)
from pulselake.functions.sql import aliased_columns, quoted, with_columns
from pulselake.functions.times import (
    duration_seconds,
    midnight_literal,
    seconds_to_minutes,
)
from pulselake.operators.cleaning import add_date_parts

# Curated column names mapped to their SQL expressions, in output order.
_HEALTH_MEASURES = {
    "calorias_consumidas": kj_to_kcal("dietary_energy_kj"),
    "calorias_gastas": energy_expenditure("resting_energy_kj", "active_energy_kj"),
    "calorias_repouso_kcal": kj_to_kcal("resting_energy_kj"),
    "calorias_ativas_kcal": kj_to_kcal("active_energy_kj"),
    "distancia_km": "walking__running_distance_km",
    "velocidade_caminhada_km_hr": "walking_speed_kmhr",
    "batimentos_max_bpm": "heart_rate_max_bpm",
    "batimentos_min_bpm": "heart_rate_min_bpm",
    "batimentos_media_bpm": heart_rate_midpoint(),
    "tempo_em_pe_horas": "apple_stand_hour_hours",
}
_SESSION_COLUMNS = {
    "tipo_de_exercicio": "workout_type",
    "data": "start",
    "duracao": "duration",
    "duracao_s": duration_seconds("duration"),
    "duracao_min": seconds_to_minutes(duration_seconds("duration")),
    "energia_ativa_kcal": "active_energy_kcal",
    "intensidade_kcal_hr_kg": "intensity_kcalhrkg",
    "batimento_maximo_bpm": "max_heart_rate_bpm",
    "batimento_medio_bpm": "avg_heart_rate_bpm",
    "quantidade_de_passos": "step_count",
    "distancia_km": "distance_km",
}
_SUMMARY_COLUMNS = {
    "duracao_min": seconds_to_minutes("sum(duracao_s)"),
    "energia_ativa_kcal": "sum(energia_ativa_kcal)",
    "intensidade_kcal_hr_kg": "avg(intensidade_kcal_hr_kg)",
    "batimento_maximo_bpm": "avg(batimento_maximo_bpm)",
    "batimento_medio_bpm": "avg(batimento_medio_bpm)",
    "quantidade_de_passos": "sum(quantidade_de_passos)",
    "distancia_km": "sum(distancia_km)",
    "quantidade_no_dia": "count(*)",
}
_TOTALS = ("duracao_min", "energia_ativa_kcal", "quantidade_de_passos", "distancia_km")
_INTEGERS = ("quantidade_de_passos", "quantidade_no_dia")

SUMMARY_KEY = ("tipo_de_exercicio", *DATE_PARTITION_COLUMNS)
SUMMARY_FIGURES = tuple(_SUMMARY_COLUMNS)
SUMMARY_MEANS = (
    "intensidade_kcal_hr_kg",
    "batimento_maximo_bpm",
    "batimento_medio_bpm",
)

# File schema of each curated dataset, excluding partition columns.
CURATED_SCHEMAS = {
    HEALTH: "account_id bigint, data timestamp_ntz, "
    + ", ".join(f"{name} double" for name in _HEALTH_MEASURES),
    WORKOUTS: "tipo_de_exercicio string, "
    + ", ".join(
        f"{name} {'bigint' if name in _INTEGERS else 'double'}"
        for name in _SUMMARY_COLUMNS
    ),
}


def round_numeric(df: DataFrame, places: int = 2) -> DataFrame:
    """Round every fractional column half away from zero, preserving other columns, names and order."""
    round_exprs = {}
    for field in df.schema:
        if isinstance(field.dataType, DoubleType):
            round_exprs[field.name] = round_half_up(quoted(field.name), places)
        elif isinstance(field.dataType, FractionalType):
            round_exprs[field.name] = f"round({quoted(field.name)}, {places})"
    return with_columns(df, **round_exprs)


def select_days(
    cleaned: DataFrame,
    dataset: Dataset,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Filter to rows from ``start_date`` to ``end_date`` inclusive; both bounds are optional.

    The filter prunes partitions if the date partition columns are present, and Parquet row groups otherwise.
    """
    time_expr = (
        "make_date(year, month, day)"
        if set(DATE_PARTITION_COLUMNS) <= set(cleaned.columns)
        else dataset.time.name
    )
    if start_date:
        cleaned = cleaned.filter(f"{time_expr} >= {midnight_literal(start_date)}")
    if end_date:
        cleaned = cleaned.filter(
            f"{time_expr} < {midnight_literal(end_date)} + INTERVAL 1 DAY"
        )
    return cleaned


def project_health(
    cleaned: DataFrame, keep: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Project health rows to the curated units and column names, without rounding."""
    return cleaned.select(*keep, *aliased_columns(data="date", **_HEALTH_MEASURES))


def curate_health(
    cleaned: DataFrame, keep: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Return one curated row per cleaned row with a non-null timestamp. Requires no shuffle."""
    return add_date_parts(
        round_numeric(project_health(cleaned.filter("date IS NOT NULL"), keep)), "data"
    )


def project_workouts(
    cleaned: DataFrame, keep: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Project sessions to the curated column names and add duration in seconds and minutes, without rounding."""
    return cleaned.select(*keep, *aliased_columns(**_SESSION_COLUMNS))


def _aggregate_workouts(
    cleaned: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the given summary columns by day and type, excluding sessions where either is null."""
    sessions_df = project_workouts(
        cleaned.filter("workout_type IS NOT NULL AND start IS NOT NULL"), per
    )
    aggregates = aliased_columns(**{name: _SUMMARY_COLUMNS[name] for name in columns})
    summary_df = (
        add_date_parts(sessions_df, "data").groupBy(*per, *SUMMARY_KEY).agg(*aggregates)
    )
    return summary_df.select(
        *per, "tipo_de_exercicio", *columns, *DATE_PARTITION_COLUMNS
    )


def workout_totals(cleaned: DataFrame) -> DataFrame:
    """Sum minutes, energy, steps and distance by day and type, without rounding."""
    return _aggregate_workouts(cleaned, _TOTALS)


def workout_means(cleaned: DataFrame) -> DataFrame:
    """Compute unweighted means by day and type, without rounding. The maximum heart rate is averaged too."""
    return _aggregate_workouts(cleaned, SUMMARY_MEANS)


def workout_counts(cleaned: DataFrame) -> DataFrame:
    """Count sessions by day and type."""
    return _aggregate_workouts(cleaned, ["quantidade_no_dia"])


def attach_workout_counts(metrics: DataFrame, counts: DataFrame) -> DataFrame:
    """Join session counts to ``metrics`` one-to-one on day and type."""
    return metrics.join(counts, list(SUMMARY_KEY))


def curate_workouts(cleaned: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build the curated summary, grouped by day, type and the ``per`` columns.

    Totals, means and count come from one aggregation. Partial aggregation runs in each task first, so a
    dominant type or day doesn't skew the shuffle.
    """
    return round_numeric(_aggregate_workouts(cleaned, SUMMARY_FIGURES, per))


def curate(cleaned: DataFrame, dataset: Dataset) -> DataFrame:
    """Transform cleaned rows of ``dataset`` into curated rows. Each day is processed independently."""
    return {HEALTH: curate_health, WORKOUTS: curate_workouts}[dataset](cleaned)
