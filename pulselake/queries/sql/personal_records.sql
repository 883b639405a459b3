WITH starts AS (
  SELECT account_id, workout_type, start, max(distance_km) AS distance_km
  FROM workout_sessions WHERE start IS NOT NULL AND workout_type IS NOT NULL AND distance_km > 0 GROUP BY ALL
),
records AS (
  FROM starts
  QUALIFY distance_km > coalesce(max(distance_km) OVER (
    PARTITION BY account_id, workout_type ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ), 0)
)
SELECT *, lag(distance_km) OVER by_start AS previous_km,
       (start::DATE - lag(start::DATE) OVER by_start)::INT AS days_since_previous,
       lead(start) OVER by_start IS NULL AS is_current
FROM records WINDOW by_start AS (PARTITION BY account_id, workout_type ORDER BY start)
