-- uses: health_messages, workout_messages, timed_sessions=workout_messages
SELECT w.record_id, w.account_id, workout_type, start, count(heart_rate_max_bpm) AS readings,
       max(heart_rate_max_bpm) AS peak_bpm, avg(heart_rate_max_bpm) AS mean_bpm
FROM timed_sessions w LEFT JOIN health_messages r ON r.account_id = w.account_id AND date >= start AND date < end_time
WHERE seconds IS NOT NULL GROUP BY ALL
