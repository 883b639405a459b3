-- uses: timed_sessions=workout_sessions
SELECT workout_type, count(*) AS sessions,
       quantile_cont(seconds / 60, 0.25) AS p25_minutes, quantile_cont(seconds / 60, 0.5) AS p50_minutes,
       quantile_cont(seconds / 60, 0.75) AS p75_minutes, quantile_cont(seconds / 60, 0.95) AS p95_minutes
FROM timed_sessions WHERE workout_type IS NOT NULL AND seconds IS NOT NULL GROUP BY ALL
