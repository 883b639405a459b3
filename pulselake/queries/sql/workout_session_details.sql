-- uses: timed_sessions=workout_sessions
SELECT account_id, workout_type AS tipo_de_exercicio, start AS data, duration AS duracao, seconds AS duracao_s,
       round((seconds / 60)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS duracao_min,
       round(active_energy_kcal::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS energia_ativa_kcal,
       round(intensity_kcalhrkg::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS intensidade_kcal_hr_kg,
       round(max_heart_rate_bpm::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS batimento_maximo_bpm,
       round(avg_heart_rate_bpm::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS batimento_medio_bpm,
       step_count AS quantidade_de_passos,
       round(distance_km::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS distancia_km
FROM timed_sessions
