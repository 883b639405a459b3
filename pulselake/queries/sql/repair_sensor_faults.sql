WITH faults AS (
  SELECT *,
         CASE WHEN heart_rate_max_bpm BETWEEN 20 AND 250 THEN heart_rate_max_bpm END AS high,
         CASE WHEN heart_rate_min_bpm BETWEEN 20 AND 250 THEN heart_rate_min_bpm END AS low,
         active_energy_kj > 0 AND walking__running_distance_km > active_energy_kj * 0.1::DOUBLE AS in_metres
  FROM health_readings
)
SELECT account_id, export_date, date,
       CASE WHEN dietary_energy_kj >= 0 THEN dietary_energy_kj END AS dietary_energy_kj,
       CASE WHEN resting_energy_kj >= 0 THEN resting_energy_kj END AS resting_energy_kj,
       CASE WHEN active_energy_kj >= 0 THEN active_energy_kj END AS active_energy_kj,
       CASE WHEN low > high THEN low ELSE high END AS heart_rate_max_bpm,
       CASE WHEN low > high THEN high ELSE low END AS heart_rate_min_bpm,
       CASE WHEN in_metres THEN walking__running_distance_km / 1000
            WHEN walking__running_distance_km >= 0 THEN walking__running_distance_km
       END AS walking__running_distance_km,
       CASE WHEN walking_speed_kmhr >= 0 THEN walking_speed_kmhr END AS walking_speed_kmhr,
       CASE WHEN apple_stand_hour_hours >= 0 THEN apple_stand_hour_hours END AS apple_stand_hour_hours,
       concat_ws('|',
         CASE WHEN faults.dietary_energy_kj < 0 OR faults.resting_energy_kj < 0 OR faults.active_energy_kj < 0
                OR faults.walking__running_distance_km < 0 OR faults.walking_speed_kmhr < 0
                OR faults.apple_stand_hour_hours < 0 THEN 'negative' END,
         CASE WHEN high IS DISTINCT FROM faults.heart_rate_max_bpm OR low IS DISTINCT FROM faults.heart_rate_min_bpm
              THEN 'heart_rate_range' END,
         CASE WHEN low > high THEN 'heart_rate_order' END,
         CASE WHEN in_metres THEN 'metres' END
       ) AS repairs
FROM faults WHERE repairs <> ''
