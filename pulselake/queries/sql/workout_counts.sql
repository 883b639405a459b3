SELECT workout_type AS tipo_de_exercicio, count(*) AS quantidade_no_dia,
       year(start)::INT AS year, month(start)::INT AS month, day(start)::INT AS day
FROM workout_sessions WHERE workout_type IS NOT NULL AND start IS NOT NULL GROUP BY ALL
