-- uses: export_cells, required_headers
WITH absent AS (
  SELECT version_id, string_agg(header, '|' ORDER BY header) AS absent_headers
  FROM (FROM named_files JOIN required_headers USING (dataset)) ANTI JOIN export_headers USING (version_id, header)
  GROUP BY ALL
),
sizes AS (SELECT version_id, max(line_no) AS line_count FROM export_lines GROUP BY ALL),
bad_times AS (
  SELECT version_id, min(line_no) AS bad_line FROM export_cells
  WHERE is_time_column AND text IS NOT NULL AND time IS NULL GROUP BY ALL
),
judged AS (
  SELECT * EXCLUDE (content),
         CASE WHEN dataset = 'other' THEN 'ignored' WHEN line_count IS NULL THEN 'empty'
              WHEN absent_headers IS NOT NULL THEN 'missing_columns' WHEN bad_line IS NOT NULL THEN 'bad_time'
              ELSE 'ok' END AS status
  FROM named_files
  LEFT JOIN absent USING (version_id) LEFT JOIN sizes USING (version_id) LEFT JOIN bad_times USING (version_id)
)
SELECT *, status = 'ok' AND row_number() OVER (
  PARTITION BY account_id, file_name, status ORDER BY arrived_at DESC, version_id DESC
) = 1 AS to_load
FROM judged
