WITH calendar AS (
  SELECT account_id,
         unnest(generate_series(min(export_date), (SELECT max(export_date) FROM health_readings), INTERVAL 1 DAY))::DATE
           AS export_date
  FROM health_readings GROUP BY account_id
),
missing AS (
  SELECT *, export_date - (row_number() OVER (PARTITION BY account_id ORDER BY export_date))::INT AS run
  FROM calendar ANTI JOIN health_readings USING (account_id, export_date)
)
SELECT account_id, min(export_date) AS gap_start, max(export_date) AS gap_end, count(*)::INT AS missing_days,
       gap_end = (SELECT max(export_date) FROM health_readings) AS is_open
FROM missing GROUP BY account_id, run
