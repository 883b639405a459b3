-- uses: timed_sessions=workout_sessions
WITH peaks AS (
  SELECT account_id, start, end_time, max(max_heart_rate_bpm) AS peak_bpm
  FROM timed_sessions WHERE end_time IS NOT NULL AND max_heart_rate_bpm IS NOT NULL GROUP BY ALL
)
SELECT peaks.*, date AS reading_time, heart_rate_min_bpm AS after_bpm, peak_bpm - heart_rate_min_bpm AS drop_bpm
FROM peaks LEFT JOIN (FROM health_readings WHERE heart_rate_min_bpm > 0) r
  ON r.account_id = peaks.account_id AND date >= end_time AND date <= end_time + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY peaks.account_id, start, end_time ORDER BY date, heart_rate_min_bpm) = 1
