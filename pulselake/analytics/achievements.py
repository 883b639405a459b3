"""Per-account workout achievements: streaks, personal records, leaderboards and training load."""

from pyspark.sql import DataFrame

from pulselake.analytics.days import (
    ACCOUNT_DAY_KEY,
    ACCOUNT_DAY_WINDOW,
    aggregate_daily_workouts,
)
from pulselake.analytics.workouts import filter_valid_sessions
from pulselake.functions.measures import round_half_up
from pulselake.functions.sql import aliased_columns, with_columns
from pulselake.operators.running import add_running_aggregate, add_range_buckets

# Time constant, in days, of each exponentially weighted moving average (EWMA) of training load.
_DECAY_DAYS = {"fitness": 42, "fatigue": 7}

# Epochs are short enough for the faster decay factor (about 1e-201 per epoch) to fit in a double.
_EPOCH_DAYS = 3000


def find_workout_streaks(sessions_df: DataFrame) -> DataFrame:
    """Find each account's streaks of consecutive workout days and flag the longest, breaking ties by recency."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    daily_df = with_columns(
        aggregate_daily_workouts(sessions_df),
        run=f"activity_date - row_number() OVER ({ACCOUNT_DAY_WINDOW})",
    )
    streaks_df = daily_df.groupBy("account_id", "run").agg(
        *aliased_columns(
            streak_start="min(activity_date)",
            streak_end="max(activity_date)",
            streak_days="int(count(*))",
            sessions="sum(sessions)",
        )
    )
    rank_window = "PARTITION BY account_id ORDER BY streak_days DESC, streak_start DESC"
    return with_columns(
        streaks_df.drop("run"), is_longest=f"row_number() OVER ({rank_window}) = 1"
    )


def find_distance_records(sessions_df: DataFrame) -> DataFrame:
    """Return sessions that set a distance record for their account and workout type, with the previous record."""
    keys = ["account_id", "workout_type"]
    valid_df = filter_valid_sessions(sessions_df).filter("distance_km > 0")
    distances_df = valid_df.groupBy(*keys, "start").agg(
        *aliased_columns(distance_km="max(distance_km)")
    )
    # The minimum of this struct is the longest distance, with ties broken by earliest start.
    sort_key = "struct(-distance_km AS minus_km, start)"
    window_kwargs = {"keys": keys, "order": ["start"]}
    running_best_df = add_running_aggregate(
        add_range_buckets(distances_df, **window_kwargs),
        "min",
        sort_key,
        **window_kwargs,
    )
    return running_best_df.filter(
        "earlier IS NULL OR distance_km > -earlier.minus_km"
    ).select(
        *distances_df.columns,
        *aliased_columns(
            previous_km="-earlier.minus_km",
            days_since_previous="datediff(date(start), date(earlier.start))",
            is_current="start = overall.start",
        ),
    )


def build_distance_leaderboard(sessions_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` accounts by total distance per month and workout type, after deduplicating sessions.

    Each task keeps only its local top N before the shuffle, so no task ranks all accounts for a workout type.
    """
    deduped_df = filter_valid_sessions(sessions_df).filter("distance_km > 0").distinct()
    totals_df = deduped_df.groupBy(
        *aliased_columns(month_start="trunc(start, 'month')"),
        "workout_type",
        "account_id",
    ).agg(
        *aliased_columns(
            distance_km=round_half_up("sum(distance_km)"), sessions="count(*)"
        )
    )
    rank_window = (
        "PARTITION BY month_start, workout_type ORDER BY distance_km DESC, account_id"
    )
    leaders_df = with_columns(
        totals_df, place=f"row_number() OVER ({rank_window})"
    ).filter(f"place <= {top_n}")
    return leaders_df.select(
        "month_start", "workout_type", "place", "account_id", "distance_km", "sessions"
    )


def compute_training_load(sessions_df: DataFrame) -> DataFrame:
    """Compute each workout day's energy load and its end-of-day long-term (fitness) and short-term (fatigue) EWMAs.

    Each EWMA is a running sum of loads, divided by the decay since a reference date and rescaled at the
    end, so rest days need no rows. The reference date resets every epoch to avoid overflow.
    """
    daily_df = with_columns(
        aggregate_daily_workouts(
            sessions_df.filter("active_energy_kcal > 0")
        ).withColumnRenamed("workout_kcal", "load_kcal"),
        epoch=f"floor(unix_date(activity_date) / {_EPOCH_DAYS})",
        age=f"pmod(unix_date(activity_date), {_EPOCH_DAYS})",
    )
    epoch_window = "OVER (PARTITION BY account_id, epoch ORDER BY activity_date)"
    scaled_sum_exprs = {
        f"sum_{decay_days}": f"sum(load_kcal / {decay_days} * pow({decay_days - 1} / {decay_days}, -age)) {epoch_window}"
        for decay_days in _DECAY_DAYS.values()
    }
    daily_df = with_columns(
        daily_df, **scaled_sum_exprs, ends_epoch=f"lead(age) {epoch_window} IS NULL"
    )
    # The collected list is bounded: one entry per prior epoch, and the full date range has about 1,200 epochs.
    prior_epochs_window = "OVER (PARTITION BY account_id ORDER BY epoch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    epoch_totals_expr = (
        f"if(ends_epoch, struct(epoch, {', '.join(scaled_sum_exprs)}), NULL)"
    )
    daily_df = with_columns(
        daily_df, earlier=f"collect_list({epoch_totals_expr}) {prior_epochs_window}"
    )

    def build_ewma_expr(decay_days: int) -> str:
        decay_factor = f"{decay_days - 1} / {decay_days}"
        decayed_sum_expr = f"past.sum_{decay_days} * pow({decay_factor}, {_EPOCH_DAYS} * (epoch - past.epoch))"
        return f"aggregate(earlier, sum_{decay_days}, (total, past) -> total + {decayed_sum_expr}) * pow({decay_factor}, age)"

    ewma_exprs = {
        name: build_ewma_expr(decay_days) for name, decay_days in _DECAY_DAYS.items()
    }
    return daily_df.select(
        *ACCOUNT_DAY_KEY, "load_kcal", *aliased_columns(**ewma_exprs)
    )
