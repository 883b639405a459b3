-- uses: timed_sessions=workout_sessions
SELECT start::DATE AS activity_date, count(*) AS cleaned_rows, count(DISTINCT workout_type) AS curated_rows,
       count(workout_type) AS published_sessions, count(*) - count(workout_type) AS untyped_sessions,
       sum(active_energy_kcal) FILTER (workout_type IS NULL) AS untyped_kcal,
       count(workout_type) FILTER (seconds IS NULL) AS no_duration_sessions
FROM timed_sessions WHERE start IS NOT NULL GROUP BY ALL
