"""Forecast each account's daily active energy.

Daily totals are noisy and include double-counted and partially recorded days, but most people have one
baseline on weekdays and another at weekends. The forecast is the account's median for that day type,
shrunk towards its overall median when there are few such days.
"""

import datetime as dt

from pyspark.sql import DataFrame

from pulselake.analytics.days import aggregate_daily_active_energy
from pulselake.functions.sql import aliased_columns, with_columns

# Prior weight of the overall median, equivalent to this many observed days of the forecast's day type.
_PRIOR_DAYS = 4


def _is_weekend(date_col: str) -> str:
    return f"weekday({date_col}) >= 5"


def forecast_energy(
    readings: DataFrame, last_day: dt.date, horizon: int = 7, min_history: int = 14
) -> DataFrame:
    """Return forecasts and actuals for the ``horizon`` days after ``last_day``, for accounts with enough history.

    Data after ``last_day`` never leaks into a forecast. History and actuals come from one aggregation over account-days.
    """

    def smoothed_median(day_filter: str) -> str:
        values = f"if({day_filter}, known_kcal, NULL)"
        weighted_term = f"coalesce(median({values}) * count({values}), 0)"
        return f"({weighted_term} + median(known_kcal) * {_PRIOR_DAYS}) / (count({values}) + {_PRIOR_DAYS})"

    cutoff = f"DATE '{last_day}'"
    daily_df = with_columns(
        aggregate_daily_active_energy(readings).filter(
            f"activity_date <= {cutoff} + {horizon}"
        ),
        known_kcal=f"if(activity_date <= {cutoff}, active_kcal, NULL)",
    )
    accounts_df = daily_df.groupBy("account_id").agg(
        *aliased_columns(
            history_days="int(count(known_kcal))",
            history_mean="avg(known_kcal)",
            weekend=smoothed_median(_is_weekend("activity_date")),
            working_day=smoothed_median(f"NOT {_is_weekend('activity_date')}"),
            outcomes=f"collect_list(struct(activity_date, active_kcal)) FILTER (WHERE activity_date > {cutoff})",
        )
    )
    eligible_df = accounts_df.filter(
        f"history_days >= {min_history} AND history_mean > 0"
    )
    return with_columns(
        eligible_df,
        forecast_date=f"explode(sequence({cutoff} + 1, {cutoff} + {horizon}))",
    ).select(
        *("account_id", "forecast_date", "history_days"),
        *aliased_columns(
            predicted_kcal=f"greatest(if({_is_weekend('forecast_date')}, weekend, working_day), 0)",
            actual_kcal="map_from_entries(outcomes)[forecast_date]",
        ),
    )
