-- uses: loaded_cells
SELECT account_id, export_date, version_id, line_no,
       max(cell) FILTER (header = 'Date') AS date,
       max(cell) FILTER (header = 'Dietary Energy (kJ)') AS dietary_energy_kj,
       max(cell) FILTER (header = 'Resting Energy (kJ)') AS resting_energy_kj,
       max(cell) FILTER (header = 'Active Energy (kJ)') AS active_energy_kj,
       max(cell) FILTER (header = 'Heart Rate [Max] (bpm)') AS heart_rate_max_bpm,
       max(cell) FILTER (header = 'Heart Rate [Min] (bpm)') AS heart_rate_min_bpm,
       max(cell) FILTER (header = 'Walking + Running Distance (km)') AS walking__running_distance_km,
       max(cell) FILTER (header = 'Walking Speed (km/hr)') AS walking_speed_kmhr,
       max(cell) FILTER (header = 'Apple Stand Hour (hours)') AS apple_stand_hour_hours
FROM loaded_cells WHERE dataset = 'health' GROUP BY ALL
