-- uses: erasure_states, published_totals=erasure_states
WITH asked AS (SELECT account_id FROM erasure_requests),
stored AS (
  SELECT 'files' AS name, arrived_at::DATE AS day, account_id IN (FROM asked) AS erased FROM export_files
  UNION ALL
  SELECT 'records', arrived_at::DATE, account_id IN (FROM asked) FROM stream_records
  UNION ALL
  SELECT 'events', event_time::DATE,
         version_id IN (SELECT version_id FROM export_files SEMI JOIN asked USING (account_id))
         OR EXISTS (FROM asked WHERE starts_with(detail.object.key, account_id || '/'))
  FROM object_events
  UNION ALL
  SELECT 'cleaned_' || dataset, day, account_id IN (FROM asked) FROM history_facts
),
days AS (SELECT name, day, count(*) AS had, count(*) FILTER (erased IS NOT TRUE) AS has FROM stored GROUP BY ALL)
SELECT name AS dataset, coalesce(day::VARCHAR, 'none') AS stored_day, had AS rows_before, has AS rows_after,
       NULL::DOUBLE AS kcal_after, has < had AS touched
FROM days
UNION ALL
SELECT 'curated_' || dataset, day::VARCHAR, earlier.curated_rows, coalesce(later.curated_rows, 0), later.active_kcal,
       has < had
FROM (FROM published_totals WHERE state = 'before') earlier
LEFT JOIN (FROM published_totals WHERE state = 'after') later USING (dataset, day)
JOIN days USING (day)
WHERE name = 'cleaned_' || dataset
