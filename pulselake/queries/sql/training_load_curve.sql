WITH loads AS (
  SELECT account_id, start::DATE AS activity_date, sum(active_energy_kcal) AS load_kcal
  FROM workout_sessions WHERE start IS NOT NULL AND active_energy_kcal > 0 GROUP BY ALL
)
SELECT today.*,
       sum(past.load_kcal / 42 * pow(41 / 42, today.activity_date - past.activity_date)) AS fitness,
       sum(past.load_kcal / 7 * pow(6 / 7, today.activity_date - past.activity_date)) AS fatigue
FROM loads today JOIN loads past ON past.account_id = today.account_id AND past.activity_date <= today.activity_date
GROUP BY ALL
