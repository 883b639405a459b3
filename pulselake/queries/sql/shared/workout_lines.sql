-- uses: loaded_cells
SELECT account_id, export_date,
       max(text) FILTER (header = 'Workout Type') AS workout_type,
       max(time) FILTER (header = 'Start') AS start,
       max(text) FILTER (header = 'Duration') AS duration,
       max(number) FILTER (header = 'Active Energy (kcal)') AS active_energy_kcal,
       max(number) FILTER (header = 'Intensity (kcal/hr·kg)') AS intensity_kcalhrkg,
       max(number) FILTER (header = 'Max. Heart Rate (bpm)') AS max_heart_rate_bpm,
       max(number) FILTER (header = 'Avg. Heart Rate (bpm)') AS avg_heart_rate_bpm,
       max(whole) FILTER (header = 'Step Count') AS step_count,
       max(number) FILTER (header = 'Distance (km)') AS distance_km
FROM loaded_cells WHERE dataset = 'workouts' GROUP BY account_id, export_date, line_no
