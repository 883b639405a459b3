-- uses: verdicts
WITH exports AS (
  SELECT account_id, export_date, dataset, min(arrived_at) FILTER (status = 'ok') AS first_at,
         if(first_at IS NULL, 'rejected', 'ok') AS state
  FROM verdicts WHERE dataset <> 'other' GROUP BY account_id, export_date, dataset
)
SELECT account_id, export_date,
       coalesce(h.state, 'absent') AS health_state, coalesce(w.state, 'absent') AS workouts_state,
       CASE WHEN h.first_at >= w.first_at THEN h.first_at WHEN h.first_at < w.first_at THEN w.first_at END AS ready_at,
       abs(epoch_us(h.first_at) - epoch_us(w.first_at)) // 1000000 AS wait_seconds
FROM (FROM exports WHERE dataset = 'health') h
FULL JOIN (FROM exports WHERE dataset = 'workouts') w USING (account_id, export_date)
