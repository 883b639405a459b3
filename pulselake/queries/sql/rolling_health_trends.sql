-- uses: energy_days
WITH pairs AS (
  SELECT today.*, today.activity_date - past.activity_date AS age, past.active_kcal AS past_kcal
  FROM energy_days today JOIN energy_days past USING (account_id)
)
SELECT account_id, activity_date, active_kcal, (count(*) FILTER (age < 7))::INT AS days_7, count(*)::INT AS days_28,
       avg(past_kcal) FILTER (age < 7) AS mean_7_kcal, avg(past_kcal) AS mean_28_kcal,
       max(active_kcal / past_kcal) FILTER (age = 7 AND past_kcal > 0) AS week_ratio
FROM pairs WHERE age BETWEEN 0 AND 27 GROUP BY account_id, activity_date, active_kcal
