-- uses: health_messages
WITH gaps AS (
  SELECT *, date - lag(date) OVER (PARTITION BY account_id ORDER BY date) > INTERVAL 15 MINUTE AS opens
  FROM health_messages
)
SELECT account_id, min(date) AS first_time, max(date) AS last_time, count(*) AS messages,
       sum(active_energy_kj) * 0.239::DOUBLE AS active_kcal
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY date) AS session FROM gaps)
GROUP BY account_id, session
