-- uses: timed_sessions=workout_sessions
WITH health AS (
  SELECT account_id, date::DATE AS activity_date, count(*) AS n, sum(active_energy_kj) * 0.239::DOUBLE AS active_kcal
  FROM health_readings WHERE date IS NOT NULL GROUP BY ALL
),
workouts AS (
  SELECT account_id, start::DATE AS activity_date, count(*) AS n, sum(active_energy_kcal) AS workout_kcal,
         sum(seconds) / 60 AS workout_minutes, first(workout_type ORDER BY of_type DESC, workout_type) AS main_type
  FROM (
    SELECT *, count(workout_type) OVER (PARTITION BY account_id, start::DATE, workout_type) AS of_type
    FROM timed_sessions
  )
  WHERE start IS NOT NULL GROUP BY ALL
)
SELECT account_id, activity_date, coalesce(health.n, 0) AS readings, coalesce(workouts.n, 0) AS sessions,
       active_kcal, workout_kcal, workout_minutes,
       CASE WHEN active_kcal > 0 THEN workout_kcal / active_kcal END AS workout_share, main_type
FROM health FULL JOIN workouts USING (account_id, activity_date)
