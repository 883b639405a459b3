SELECT account_id, date::DATE AS activity_date, count(*) AS readings,
       sum(dietary_energy_kj) * 0.239::DOUBLE AS consumed_kcal,
       sum(resting_energy_kj) * 0.239::DOUBLE AS resting_kcal,
       sum(active_energy_kj) * 0.239::DOUBLE AS active_kcal,
       sum(resting_energy_kj + active_energy_kj) * 0.239::DOUBLE AS spent_kcal,
       sum(walking__running_distance_km) AS distance_km, sum(apple_stand_hour_hours) AS stand_hours,
       avg(walking_speed_kmhr) AS mean_speed_kmhr,
       max(heart_rate_max_bpm) AS max_bpm, min(heart_rate_min_bpm) AS min_bpm,
       avg((heart_rate_max_bpm + heart_rate_min_bpm) / 2) AS mid_bpm
FROM health_readings WHERE date IS NOT NULL GROUP BY ALL
