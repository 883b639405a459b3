WITH totals AS (
  SELECT date_trunc('month', start)::DATE AS month_start, workout_type, account_id, count(*) AS sessions,
         round(sum(distance_km)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS distance_km
  FROM (SELECT DISTINCT * FROM workout_sessions)
  WHERE start IS NOT NULL AND workout_type IS NOT NULL AND distance_km > 0
  GROUP BY ALL
)
SELECT month_start, workout_type,
       (row_number() OVER (PARTITION BY month_start, workout_type ORDER BY distance_km DESC, account_id))::INT AS place,
       account_id, distance_km, sessions
FROM totals QUALIFY place <= 10
