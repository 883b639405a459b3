-- uses: health_messages
SELECT account_id, record_id, date, heart_rate_max_bpm, heart_rate_min_bpm,
       (heart_rate_max_bpm + heart_rate_min_bpm) / 2 AS mid_bpm
FROM health_messages WHERE mid_bpm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY date DESC, record_id DESC) = 1
