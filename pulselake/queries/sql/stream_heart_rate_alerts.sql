-- uses: health_messages
WITH thresholds AS (
  SELECT account_id, list(heart_rate_max_bpm ORDER BY heart_rate_max_bpm)[(count(*) * 99 + 99) // 100] AS threshold_bpm
  FROM health_readings WHERE heart_rate_max_bpm IS NOT NULL GROUP BY account_id HAVING count(*) >= 20
)
SELECT record_id, account_id, date, heart_rate_max_bpm, threshold_bpm
FROM health_messages JOIN thresholds USING (account_id) WHERE heart_rate_max_bpm > threshold_bpm
