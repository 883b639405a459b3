-- uses: timed_sessions=workout_sessions
SELECT w.*, count(date) AS readings, sum(active_energy_kj) * 0.239::DOUBLE AS active_kcal,
       max(heart_rate_max_bpm) AS peak_bpm
FROM (SELECT DISTINCT account_id, start, end_time FROM timed_sessions WHERE end_time IS NOT NULL) w
LEFT JOIN health_readings r ON r.account_id = w.account_id AND date >= start AND date < end_time
GROUP BY ALL
