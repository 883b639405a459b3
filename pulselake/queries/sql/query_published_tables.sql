-- uses: published_health=health_readings, timed_sessions=workout_sessions, published_workouts
SELECT make_date(year, month, day) AS activity_date, count(data) AS readings, count(DISTINCT account_id) AS accounts,
       sum(calorias_consumidas) AS consumed_kcal, sum(calorias_gastas) AS spent_kcal,
       sum(calorias_ativas_kcal) AS active_kcal, coalesce(sum(quantidade_no_dia), 0)::BIGINT AS sessions,
       sum(duracao_min) AS workout_minutes, sum(energia_ativa_kcal) AS workout_kcal,
       first(tipo_de_exercicio ORDER BY quantidade_no_dia DESC NULLS LAST, tipo_de_exercicio) AS main_type
FROM (FROM published_health UNION ALL BY NAME FROM published_workouts WHERE account_id IS NULL)
GROUP BY ALL
