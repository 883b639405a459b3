-- uses: timed_sessions=workout_sessions
SELECT workout_type AS tipo_de_exercicio, year(start)::INT AS year, month(start)::INT AS month, day(start)::INT AS day,
       sum(seconds) / 60 AS duracao_min, sum(active_energy_kcal) AS energia_ativa_kcal,
       sum(step_count)::BIGINT AS quantidade_de_passos, sum(distance_km) AS distancia_km, count(*) AS quantidade_no_dia
FROM timed_sessions WHERE workout_type IS NOT NULL AND start IS NOT NULL GROUP BY ALL
