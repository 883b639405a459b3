SELECT 'health' AS dataset, account_id, export_date, date::DATE AS day, NULL::VARCHAR AS workout_type,
       active_energy_kj * 0.239::DOUBLE AS kcal, walking__running_distance_km AS km, false AS loaded
FROM health_readings
UNION ALL
SELECT 'workouts', account_id, export_date, start::DATE, workout_type, active_energy_kcal, distance_km, false
FROM workout_sessions
