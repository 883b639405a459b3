-- uses: health_lines, health_messages
WITH streamed AS (
  SELECT account_id, date::DATE AS activity_date, count(*) AS n, sum(active_energy_kj) * 0.239::DOUBLE AS streamed_kcal
  FROM (SELECT DISTINCT ON (account_id, value) * FROM health_messages) GROUP BY ALL
),
exported AS (
  SELECT account_id, date::DATE AS activity_date, count(*) AS n, sum(active_energy_kj) * 0.239::DOUBLE AS exported_kcal
  FROM health_lines WHERE date IS NOT NULL GROUP BY ALL
)
SELECT account_id, activity_date,
       CASE WHEN exported.n IS NULL THEN 'stream_only' WHEN streamed.n IS NULL THEN 'export_only'
            ELSE 'both' END AS source,
       coalesce(streamed.n, 0) AS messages, coalesce(exported.n, 0) AS export_rows, streamed_kcal, exported_kcal
FROM streamed FULL JOIN exported USING (account_id, activity_date)
