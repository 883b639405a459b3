-- uses: checked_records
-- One row per record id. Only a JSON number's text can be cast to a double.
SELECT DISTINCT record_id, account_id, value, time AS start,
       CASE WHEN json_type(body -> 'workout_type') = 'VARCHAR' THEN body ->> 'workout_type' END AS workout_type,
       CASE WHEN json_type(body -> 'duration') = 'VARCHAR' THEN body ->> 'duration' END AS duration,
       try_cast((body -> 'active_energy_kcal')::VARCHAR AS DOUBLE) AS active_energy_kcal,
       try_cast((body -> 'intensity_kcalhrkg')::VARCHAR AS DOUBLE) AS intensity_kcalhrkg,
       try_cast((body -> 'max_heart_rate_bpm')::VARCHAR AS DOUBLE) AS max_heart_rate_bpm,
       try_cast((body -> 'avg_heart_rate_bpm')::VARCHAR AS DOUBLE) AS avg_heart_rate_bpm,
       try_cast((body -> 'step_count')::VARCHAR AS DOUBLE) AS steps,
       CASE WHEN steps = floor(steps) AND abs(steps) < 2 ** 53 THEN steps::BIGINT END AS step_count,
       try_cast((body -> 'distance_km')::VARCHAR AS DOUBLE) AS distance_km
FROM checked_records WHERE reason IS NULL AND kind = 'workout'
