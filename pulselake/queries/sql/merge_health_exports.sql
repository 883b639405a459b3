-- uses: health_lines
SELECT *, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
FROM (
  FROM health_readings ANTI JOIN (FROM verdicts WHERE to_load AND dataset = 'health') USING (account_id, export_date)
  UNION ALL
  FROM health_lines
)
