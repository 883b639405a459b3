-- uses: timed_sessions=workout_sessions
WITH sessions AS (FROM timed_sessions WHERE start IS NOT NULL AND seconds > 0),
openings AS (
  SELECT DISTINCT account_id, start AS block_start FROM sessions s
  WHERE NOT EXISTS (FROM sessions o WHERE o.account_id = s.account_id AND o.start < s.start AND o.end_time > s.start)
)
SELECT sessions.account_id, block_start, max(end_time) AS block_end,
       (epoch_us(max(end_time)) - epoch_us(block_start)) // 1000000 AS block_seconds,
       count(*) AS sessions, sum(seconds)::BIGINT AS recorded_seconds
FROM sessions ASOF JOIN openings ON sessions.account_id = openings.account_id AND start >= block_start
GROUP BY sessions.account_id, block_start
