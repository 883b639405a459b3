SELECT *, concat_ws('|',
  CASE WHEN date IS NULL THEN 'no_time' END,
  CASE WHEN dietary_energy_kj < 0 OR resting_energy_kj < 0 OR active_energy_kj < 0 OR heart_rate_max_bpm < 0
         OR heart_rate_min_bpm < 0 OR walking__running_distance_km < 0 OR walking_speed_kmhr < 0
         OR apple_stand_hour_hours < 0 THEN 'negative' END,
  CASE WHEN heart_rate_max_bpm < 20 OR heart_rate_max_bpm > 250 OR heart_rate_min_bpm < 20 OR heart_rate_min_bpm > 250
       THEN 'heart_rate_range' END,
  CASE WHEN heart_rate_min_bpm > heart_rate_max_bpm THEN 'heart_rate_order' END
) AS reasons
FROM health_readings WHERE reasons <> ''
