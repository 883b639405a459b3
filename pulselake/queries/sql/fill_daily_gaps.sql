-- uses: energy_days
WITH gaps AS (
  SELECT *, lead(activity_date) OVER by_day - activity_date AS span, lead(active_kcal) OVER by_day AS next_kcal
  FROM energy_days WINDOW by_day AS (PARTITION BY account_id ORDER BY activity_date)
)
SELECT *, false AS is_filled FROM energy_days
UNION ALL
SELECT account_id, activity_date + step::INT, (active_kcal * (span - step) + next_kcal * step) / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps WHERE span <= 8)
