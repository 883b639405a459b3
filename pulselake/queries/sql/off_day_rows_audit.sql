SELECT dataset, activity_date,
       count(*) FILTER (export_date = activity_date) AS same_day_rows,
       count(*) FILTER (export_date > activity_date) AS late_rows,
       count(*) FILTER (export_date < activity_date) AS early_rows,
       count(DISTINCT account_id) FILTER (export_date > activity_date) AS late_accounts,
       (max(export_date - activity_date) FILTER (export_date > activity_date))::INT AS max_days_late
FROM (
  SELECT 'health' AS dataset, account_id, export_date, date::DATE AS activity_date FROM health_readings
  UNION ALL
  SELECT 'workouts', account_id, export_date, start::DATE FROM workout_sessions
)
WHERE activity_date IS NOT NULL GROUP BY dataset, activity_date
