-- uses: health_lines, workout_lines
WITH versions AS (FROM verdicts WHERE export_date = DATE '2025-01-30'),
curated AS (
  SELECT 'health' AS dataset, active_energy_kj * 0.239::DOUBLE AS kcal, walking__running_distance_km AS km
  FROM health_lines WHERE export_date = DATE '2025-01-30' AND date::DATE = export_date
  UNION ALL
  SELECT 'workouts', sum(active_energy_kcal), sum(distance_km)
  FROM workout_lines WHERE export_date = DATE '2025-01-30' AND start::DATE = export_date AND workout_type IS NOT NULL
  GROUP BY workout_type
)
SELECT name AS dataset,
       (SELECT count(*) FROM versions WHERE dataset = name AND to_load) AS exports_loaded,
       (SELECT count(*) FROM versions WHERE dataset = name AND status <> 'ok') AS versions_rejected,
       (SELECT coalesce(sum(line_count), 0)::BIGINT FROM versions WHERE dataset = name AND to_load) AS cleaned_rows,
       (SELECT count(*) FROM curated WHERE dataset = name) AS curated_rows,
       (SELECT sum(round(kcal::VARCHAR::DECIMAL(38, 20), 2))::DOUBLE FROM curated WHERE dataset = name) AS active_kcal,
       (SELECT sum(round(km::VARCHAR::DECIMAL(38, 20), 2))::DOUBLE FROM curated WHERE dataset = name) AS distance_km
FROM (VALUES ('health'), ('workouts')) datasets(name)
