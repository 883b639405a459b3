-- Rows with an account are that account's own summary; those without one cover all accounts.
SELECT account_id, workout_type AS tipo_de_exercicio,
       round((sum(seconds) / 60)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS duracao_min,
       round(sum(active_energy_kcal)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS energia_ativa_kcal,
       round(avg(intensity_kcalhrkg)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS intensidade_kcal_hr_kg,
       round(avg(max_heart_rate_bpm)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS batimento_maximo_bpm,
       round(avg(avg_heart_rate_bpm)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS batimento_medio_bpm,
       sum(step_count)::BIGINT AS quantidade_de_passos,
       round(sum(distance_km)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS distancia_km,
       count(*) AS quantidade_no_dia,
       year(start::DATE)::INT AS year, month(start::DATE)::INT AS month, day(start::DATE)::INT AS day
FROM timed_sessions WHERE workout_type IS NOT NULL AND start IS NOT NULL
GROUP BY workout_type, start::DATE, ROLLUP (account_id)
