WITH lows AS (
  SELECT account_id, date::DATE AS activity_date, min(heart_rate_min_bpm) AS low_bpm
  FROM health_readings WHERE date IS NOT NULL AND heart_rate_min_bpm > 0 GROUP BY ALL
)
SELECT today.*, count(*)::INT AS baseline_days, median(past.low_bpm) AS baseline_bpm,
       today.low_bpm - baseline_bpm AS excess_bpm, excess_bpm >= 8 AS is_anomaly
FROM lows today JOIN lows past USING (account_id)
WHERE today.activity_date - past.activity_date BETWEEN 1 AND 28
GROUP BY today.account_id, today.activity_date, today.low_bpm HAVING count(*) >= 7
