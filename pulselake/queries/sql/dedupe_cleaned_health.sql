SELECT *, count(*) AS copies
FROM (FROM health_readings QUALIFY date IS NULL OR export_date = max(export_date) OVER (PARTITION BY account_id, date))
GROUP BY ALL
