"""Test that sketches stay within their error bounds and frequent itemsets match an exhaustive search."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter

from pulselake.analytics import sketches
from pulselake.analytics.workouts import find_frequent_itemsets
from pulselake.datasets import HEALTH
from pulselake.queries import health, workouts
from pulselake.sources.tables import WORKOUT_SESSIONS
from tests.comparing import run_sql
from tests.rows import make_df, make_workout_session, values


def query_as_dict(query: str, data_dir: str) -> dict:
    """Run the query and return its last column, keyed by a tuple of the other columns."""
    return {
        tuple(key): value
        for *key, value in zip(*run_sql(query, data_dir).to_pydict().values())
    }


def test_approx_active_accounts_are_within_tolerance_for_every_period(spark, data_dir):
    exact_counts = query_as_dict(
        """SELECT period, date_trunc(period, time)::DATE, count(DISTINCT account_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS period
                 FROM (SELECT account_id, date AS time FROM health_readings
                       UNION SELECT account_id, start FROM workout_sessions))
           WHERE time IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        tuple(key): count
        for *key, count in values(health.approx_active_accounts(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= 0.02 * count
        for key, count in exact_counts.items()
    )


def test_daily_sketches_have_bounded_size_and_count_distinct_accounts(spark):
    df = spark.range(600_000).selectExpr(
        "id % 400000 AS account_id",
        "make_timestamp_ntz(2025, 1, 6 + id div 200000, 0, 0, 0) AS date",
    )
    sketches_df = sketches.build_daily_account_sketches(
        df, df.withColumnRenamed("date", "start")
    )
    assert max(values(sketches_df, "length(sketch)")) < (20_000,)
    for period, _, estimate in values(sketches.estimate_active_accounts(sketches_df)):
        assert abs(estimate / (200_000 if period == "day" else 400_000) - 1) < 0.03


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    values_by_group = query_as_dict(
        f"""SELECT date_trunc('month', date)::DATE, measure, list(value ORDER BY value)
            FROM health_readings UNPIVOT (value FOR measure IN ({", ".join(HEALTH.measures)}))
            WHERE date IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = values(health.approx_measure_quantiles(spark, data_dir))
    percentiles = (1, 25, 50, 75, 95, 99)
    assert [row[:3] for row in estimates] == [
        (*key, percentile)
        for key in sorted(values_by_group)
        for percentile in percentiles
    ]
    for month, measure, percentile, count, estimate in estimates:
        sorted_values = values_by_group[month, measure]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.001 * count + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_frequent_types(result_df, exact_counts: dict[tuple, int]) -> None:
    totals = Counter()
    for (month, _), count in exact_counts.items():
        totals[month] += count
    reported = {
        (month, name): (estimate, total)
        for month, name, estimate, total in values(result_df)
    }
    assert {
        key for key, count in exact_counts.items() if count * 100 >= totals[key[0]]
    } <= reported.keys()
    for key, (estimate, total) in reported.items():
        assert (
            total == totals[key[0]]
            and exact_counts[key] * 200 >= total
            and abs(estimate - exact_counts[key]) * 200 <= total
        )


def test_frequent_types_are_reported_and_rare_types_excluded(spark, data_dir):
    counts_sql = """SELECT date_trunc('month', start)::DATE, workout_type, count(*) FROM workout_sessions
                WHERE start IS NOT NULL AND workout_type IS NOT NULL GROUP BY ALL"""
    assert_frequent_types(
        workouts.approx_frequent_workout_types(spark, data_dir),
        query_as_dict(counts_sql, data_dir),
    )


def test_frequent_types_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    type_expr = "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    sessions_df = spark.range(200_000).selectExpr(
        f"{type_expr} AS workout_type", "TIMESTAMP_NTZ '2025-01-05' AS start"
    )
    exact_counts = {
        (dt.date(2025, 1, 1), name): count
        for name, count in sessions_df.groupBy("workout_type").count().collect()
    }
    assert_frequent_types(sketches.estimate_frequent_types(sessions_df), exact_counts)


def mine_itemsets_apriori(baskets: list[set[str]]) -> list[tuple]:
    results, frequent_itemsets, items = [], [()], sorted(set().union(*baskets))
    while frequent_itemsets:
        candidates = [
            (*itemset, item)
            for itemset in frequent_itemsets
            for item in items
            if not itemset or item > itemset[-1]
        ]
        counts = {
            itemset: sum(basket.issuperset(itemset) for basket in baskets)
            for itemset in candidates
        }
        frequent_itemsets = [
            itemset
            for itemset, count in counts.items()
            if count >= 3 and count * 100 >= len(baskets)
        ]
        results += [
            (
                "|".join(itemset),
                len(itemset),
                counts[itemset],
                counts[itemset] / len(baskets),
            )
            for itemset in frequent_itemsets
        ]
    return sorted(row for row in results if row[1] > 1)


def test_frequent_combinations_match_apriori_reference(spark, data_dir):
    baskets_sql = """SELECT account_id, date_trunc('week', start), list(workout_type) FROM workout_sessions
                 WHERE start IS NOT NULL AND workout_type IS NOT NULL GROUP BY ALL"""
    expected = mine_itemsets_apriori(
        [set(types) for types in query_as_dict(baskets_sql, data_dir).values()]
    )
    assert values(workouts.frequent_workout_combinations(spark, data_dir)) == expected


def test_support_denominator_includes_baskets_of_rare_types(spark):
    baskets = (
        [{"A", "B"}] * 7
        + [{"A", "C"}] * 6
        + [{f"custom {number}"} for number in range(687)]
    )
    rows = [
        make_workout_session("2025-01-30", workout_type=name, account_id=account)
        for account, basket in enumerate(baskets)
        for name in basket
    ]
    assert values(find_frequent_itemsets(make_df(spark, WORKOUT_SESSIONS, rows))) == [
        ("A|B", 2, 7, 0.01)
    ]
