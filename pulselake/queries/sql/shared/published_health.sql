-- The way through text rounds a double's shortest decimal form.
SELECT account_id, data,
       round(COLUMNS(* EXCLUDE (account_id, data))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE,
       year(data)::INT AS year, month(data)::INT AS month, day(data)::INT AS day
FROM (
  SELECT account_id, date AS data,
         dietary_energy_kj * 0.239::DOUBLE AS calorias_consumidas,
         (resting_energy_kj + active_energy_kj) * 0.239::DOUBLE AS calorias_gastas,
         resting_energy_kj * 0.239::DOUBLE AS calorias_repouso_kcal,
         active_energy_kj * 0.239::DOUBLE AS calorias_ativas_kcal,
         walking__running_distance_km AS distancia_km,
         walking_speed_kmhr AS velocidade_caminhada_km_hr,
         heart_rate_max_bpm AS batimentos_max_bpm,
         heart_rate_min_bpm AS batimentos_min_bpm,
         (heart_rate_max_bpm + heart_rate_min_bpm) / 2 AS batimentos_media_bpm,
         apple_stand_hour_hours AS tempo_em_pe_horas
  FROM $source WHERE date IS NOT NULL
)
