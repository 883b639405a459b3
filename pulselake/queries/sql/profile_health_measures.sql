SELECT date::DATE AS activity_date, measure, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM health_readings UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (account_id, export_date, date))))
WHERE date IS NOT NULL GROUP BY ALL
