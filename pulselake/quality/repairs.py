"""Deduplicate cleaned health rows, and quarantine or repair implausible values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.datasets import HEALTH
from pulselake.functions.sql import aliased_columns, with_columns

_HEART_RATES = ("heart_rate_max_bpm", "heart_rate_min_bpm")
_PLAUSIBLE_BPM = "BETWEEN 20 AND 250"

# Walking burns about 200 kJ per kilometre, so a km/kJ ratio above this means the distance was recorded in metres.
_MAX_KM_PER_KJ = 0.1

# Target rows per deduplication task. Sampling detects hot keys that hold at least a quarter of this.
_TASK_ROWS = 500_000
_SAMPLES_PER_TASK = 100

# A rule is violated when its condition is true, so null measures never violate one.
_RULES = {
    "no_time": "date IS NULL",
    "negative": f"least({', '.join(HEALTH.measures)}) < 0",
    "heart_rate_range": " OR ".join(
        f"{rate} NOT {_PLAUSIBLE_BPM}" for rate in _HEART_RATES
    ),
    "heart_rate_order": "heart_rate_min_bpm > heart_rate_max_bpm",
}


def _matching_condition_names(conditions: dict[str, str]) -> str:
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws('|', {name_exprs})"


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest export's rows per account and timestamp, collapsing exact duplicates into a ``copies`` count.

    Rows with a null timestamp are never superseded. The data is shuffled once, range-partitioned by time, so the
    result can be written by day without repartitioning. To handle skew, hot keys have their latest export
    precomputed and are then salted across tasks; the result doesn't depend on which keys are detected as hot.
    """
    key_cols = ["account_id", "date"]
    partition_cols = ["date", "account_id", "share"]
    export_date_aggs = {"oldest": "min(export_date)", "newest": "max(export_date)"}
    has_null_key = "account_id IS NULL OR date IS NULL"
    keep_condition = f"{has_null_key} OR oldest <=> newest OR export_date = newest"
    sample_df = readings.select(*key_cols).sample(
        fraction=_SAMPLES_PER_TASK / _TASK_ROWS, seed=0
    )
    # There are at most a few hot keys per task, which bounds the broadcast size.
    hot_keys_df = F.broadcast(
        sample_df.groupBy(*key_cols).count().filter(f"4 * count >= {_SAMPLES_PER_TASK}")
    )
    hot_key_stats_df = (
        readings.join(hot_keys_df, key_cols, "semi")
        .groupBy(*key_cols)
        .agg(*aliased_columns(**export_date_aggs, crowd="count(*)"))
    )
    filtered_df = readings.join(F.broadcast(hot_key_stats_df), key_cols, "left").filter(
        keep_condition
    )
    salted_df = with_columns(
        filtered_df,
        share=f"if({has_null_key} OR crowd > 0, hash({', '.join(HEALTH.columns)}), 0)",
    )
    num_partitions = max(
        readings.sparkSession.sparkContext.defaultParallelism,
        readings.count() // _TASK_ROWS,
    )
    grouped = salted_df.repartitionByRange(num_partitions, *partition_cols).groupBy(
        *HEALTH.columns, "share"
    )
    window_exprs = {
        name: f"{agg} OVER (PARTITION BY {', '.join(partition_cols)})"
        for name, agg in export_date_aggs.items()
    }
    return (
        with_columns(grouped.agg(*aliased_columns(copies="count(*)")), **window_exprs)
        .filter(keep_condition)
        .select(*HEALTH.columns, "copies")
    )


def split_implausible(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows, dropping none. Invalid rows list every violated rule in ``reasons``."""
    validated_df = with_columns(readings, reasons=_matching_condition_names(_RULES))
    return validated_df.filter("reasons = ''").drop("reasons"), validated_df.filter(
        "reasons <> ''"
    )


def repair_readings(readings: DataFrame) -> DataFrame:
    """Repair individual measures instead of quarantining their rows, and list the fixes applied in ``repairs``.

    Negative amounts and out-of-range heart rates are set to null, inverted min/max heart rates are swapped,
    and distances in metres are converted to kilometres.
    """
    amount_cols = [name for name in HEALTH.measures if name not in _HEART_RATES]
    distance_col = "walking__running_distance_km"
    max_bpm, min_bpm = (
        f"if({rate} {_PLAUSIBLE_BPM}, {rate}, NULL)" for rate in _HEART_RATES
    )
    repair_conditions = {
        "negative": f"least({', '.join(amount_cols)}) < 0",
        "heart_rate_range": _RULES["heart_rate_range"],
        "heart_rate_order": f"{min_bpm} > {max_bpm}",
        "metres": f"active_energy_kj > 0 AND {distance_col} > active_energy_kj * {_MAX_KM_PER_KJ}D",
    }
    repair_exprs = {name: f"if({name} < 0, NULL, {name})" for name in amount_cols}
    repair_exprs[distance_col] = (
        f"if({repair_conditions['metres']}, {distance_col} / 1000, {repair_exprs[distance_col]})"
    )
    repair_exprs["heart_rate_max_bpm"] = (
        f"if({min_bpm} > {max_bpm}, {min_bpm}, {max_bpm})"
    )
    repair_exprs["heart_rate_min_bpm"] = (
        f"if({min_bpm} > {max_bpm}, {max_bpm}, {min_bpm})"
    )
    return with_columns(
        readings, **repair_exprs, repairs=_matching_condition_names(repair_conditions)
    )
