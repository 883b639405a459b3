WITH distinct_rows AS (
  SELECT 'health' AS dataset, account_id, export_date, copies, active_energy_kj * 0.239::DOUBLE AS kcal
  FROM (SELECT *, count(*) AS copies FROM health_readings GROUP BY ALL)
  UNION ALL
  SELECT 'workouts', account_id, export_date, copies, active_energy_kcal
  FROM (SELECT *, count(*) AS copies FROM workout_sessions GROUP BY ALL)
)
SELECT dataset, account_id, export_date, min(copies) AS loads, sum(copies)::BIGINT AS stored_rows,
       count(*) AS distinct_rows, sum((copies - 1) * kcal) AS surplus_kcal
FROM distinct_rows GROUP BY ALL HAVING loads >= 2
