-- uses: loaded_cells
SELECT account_id, export_date,
       max(time) FILTER (header = 'Date') AS date,
       max(number) FILTER (header = 'Dietary Energy (kJ)') AS dietary_energy_kj,
       max(number) FILTER (header = 'Resting Energy (kJ)') AS resting_energy_kj,
       max(number) FILTER (header = 'Active Energy (kJ)') AS active_energy_kj,
       max(number) FILTER (header = 'Heart Rate [Max] (bpm)') AS heart_rate_max_bpm,
       max(number) FILTER (header = 'Heart Rate [Min] (bpm)') AS heart_rate_min_bpm,
       max(number) FILTER (header = 'Walking + Running Distance (km)') AS walking__running_distance_km,
       max(number) FILTER (header = 'Walking Speed (km/hr)') AS walking_speed_kmhr,
       max(number) FILTER (header = 'Apple Stand Hour (hours)') AS apple_stand_hour_hours
FROM loaded_cells WHERE dataset = 'health' GROUP BY account_id, export_date, line_no
