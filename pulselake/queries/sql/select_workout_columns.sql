-- uses: loaded_cells
SELECT account_id, export_date, version_id, line_no,
       max(cell) FILTER (header = 'Workout Type') AS workout_type,
       max(cell) FILTER (header = 'Start') AS start,
       max(cell) FILTER (header = 'Duration') AS duration,
       max(cell) FILTER (header = 'Active Energy (kcal)') AS active_energy_kcal,
       max(cell) FILTER (header = 'Intensity (kcal/hr·kg)') AS intensity_kcalhrkg,
       max(cell) FILTER (header = 'Max. Heart Rate (bpm)') AS max_heart_rate_bpm,
       max(cell) FILTER (header = 'Avg. Heart Rate (bpm)') AS avg_heart_rate_bpm,
       max(cell) FILTER (header = 'Step Count') AS step_count,
       max(cell) FILTER (header = 'Distance (km)') AS distance_km
FROM loaded_cells WHERE dataset = 'workouts' GROUP BY ALL
