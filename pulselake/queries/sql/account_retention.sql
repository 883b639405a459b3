WITH weeks AS (
  SELECT account_id, date_trunc('week', export_date)::DATE AS week FROM health_readings
  UNION
  SELECT account_id, date_trunc('week', export_date)::DATE FROM workout_sessions
),
followed AS (
  SELECT account_id, min(week) AS cohort_week,
         unnest(generate_series(0, ((SELECT max(week) FROM weeks) - min(week)) // 7))::INT AS weeks_since
  FROM weeks GROUP BY account_id
)
SELECT cohort_week, weeks_since, count(*) AS cohort_accounts, count(week) AS active_accounts,
       count(week) / count(*) AS retention
FROM followed LEFT JOIN weeks ON weeks.account_id = followed.account_id AND week = cohort_week + 7 * weeks_since
GROUP BY ALL
