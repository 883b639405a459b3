-- uses: timed_sessions=workout_sessions
SELECT period, grouping(workout_type) = 1 AS all_types, coalesce(workout_type, '*') AS workout_type,
       count(*) AS sessions, count(DISTINCT account_id) AS accounts, sum(seconds) / 60 AS minutes,
       sum(active_energy_kcal) AS energy_kcal, sum(distance_km) AS distance_km, max(max_heart_rate_bpm) AS peak_bpm,
       sum(avg_heart_rate_bpm * seconds) / sum(seconds) FILTER (avg_heart_rate_bpm IS NOT NULL AND seconds > 0)
         AS weighted_bpm
FROM (SELECT *, unnest([strftime(start, '%Y-%m'), strftime(start, '%Y'), 'all']) AS period FROM timed_sessions)
WHERE start IS NOT NULL AND workout_type IS NOT NULL
GROUP BY period, ROLLUP (workout_type)
