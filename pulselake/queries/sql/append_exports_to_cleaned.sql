-- uses: verdicts
WITH stored AS (
  SELECT 'health' AS dataset, date AS time, false AS is_new FROM health_readings
  UNION ALL
  SELECT 'workouts', start, false FROM workout_sessions
  UNION ALL
  SELECT dataset, time, true FROM export_cells
  WHERE is_time_column AND version_id IN (SELECT version_id FROM verdicts WHERE status = 'ok')
)
SELECT dataset, year(time)::INT AS year, month(time)::INT AS month, day(time)::INT AS day,
       count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_appended, count(*) AS rows_after
FROM stored WHERE time IS NOT NULL GROUP BY ALL
