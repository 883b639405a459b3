WITH runs AS (
  SELECT account_id, start::DATE AS day,
         day - (dense_rank() OVER (PARTITION BY account_id ORDER BY start::DATE))::INT AS run
  FROM workout_sessions WHERE start IS NOT NULL
)
SELECT account_id, min(day) AS streak_start, max(day) AS streak_end, count(DISTINCT day)::INT AS streak_days,
       count(*) AS sessions,
       row_number() OVER (PARTITION BY account_id ORDER BY count(DISTINCT day) DESC, min(day) DESC) = 1 AS is_longest
FROM runs GROUP BY account_id, run
