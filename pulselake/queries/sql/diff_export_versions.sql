-- uses: export_lines
WITH pairs AS (
  SELECT version_id,
         lag(version_id) OVER (PARTITION BY account_id, file_name ORDER BY arrived_at, version_id) AS previous_id
  FROM named_files WHERE dataset <> 'other' QUALIFY previous_id IS NOT NULL
),
copies AS (
  SELECT version_id AS id, line, row_number() OVER (PARTITION BY version_id, line) AS copy
  FROM export_lines WHERE line_no > 0
),
headers AS (SELECT version_id AS id, line FROM export_lines WHERE line_no = 0)
SELECT version_id, previous_id AS previous_version_id, kept AS lines_kept,
       (SELECT count(*) FROM copies WHERE id = version_id) - kept AS lines_added,
       (SELECT count(*) FROM copies WHERE id = previous_id) - kept AS lines_removed,
       (SELECT line FROM headers WHERE id = version_id)
         IS DISTINCT FROM (SELECT line FROM headers WHERE id = previous_id)
         AS header_changed
FROM (
  SELECT *, (
    SELECT count(*) FROM copies a JOIN copies b USING (line, copy) WHERE a.id = version_id AND b.id = previous_id
  ) AS kept
  FROM pairs
)
