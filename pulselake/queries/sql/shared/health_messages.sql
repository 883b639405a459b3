-- uses: checked_records
-- One row per record id. Only a JSON number's text can be cast to a double.
SELECT DISTINCT record_id, account_id, arrived_at, value, time AS date,
       try_cast((body -> 'dietary_energy_kj')::VARCHAR AS DOUBLE) AS dietary_energy_kj,
       try_cast((body -> 'resting_energy_kj')::VARCHAR AS DOUBLE) AS resting_energy_kj,
       try_cast((body -> 'active_energy_kj')::VARCHAR AS DOUBLE) AS active_energy_kj,
       try_cast((body -> 'heart_rate_max_bpm')::VARCHAR AS DOUBLE) AS heart_rate_max_bpm,
       try_cast((body -> 'heart_rate_min_bpm')::VARCHAR AS DOUBLE) AS heart_rate_min_bpm,
       try_cast((body -> 'walking__running_distance_km')::VARCHAR AS DOUBLE) AS walking__running_distance_km,
       try_cast((body -> 'walking_speed_kmhr')::VARCHAR AS DOUBLE) AS walking_speed_kmhr,
       try_cast((body -> 'apple_stand_hour_hours')::VARCHAR AS DOUBLE) AS apple_stand_hour_hours
FROM checked_records WHERE reason IS NULL AND kind = 'health'
