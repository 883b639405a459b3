-- uses: merged_facts, health_messages, workout_messages
WITH messages AS (
  SELECT 'health' AS dataset, account_id, date::DATE AS day, active_energy_kj * 0.239::DOUBLE AS kcal, value
  FROM health_messages
  UNION
  SELECT 'workouts', account_id, start::DATE, active_energy_kcal, value FROM workout_messages
),
covered AS (
  SELECT dataset, account_id, export_date AS day FROM history_facts
  UNION
  SELECT dataset, account_id, export_date FROM verdicts WHERE to_load
)
SELECT dataset, account_id, day AS activity_date, count(loaded) AS exported_rows, count(value) AS live_rows,
       sum(kcal) AS active_kcal
FROM (FROM merged_facts UNION ALL BY NAME FROM messages ANTI JOIN covered USING (dataset, account_id, day))
WHERE day IS NOT NULL GROUP BY ALL
