-- uses: verdicts
SELECT version_id, dataset, export_date, status,
       CASE WHEN status = 'missing_columns' THEN absent_headers END AS missing_headers,
       CASE WHEN status <> 'ignored' THEN coalesce(line_count, 0) END AS data_lines,
       CASE WHEN status = 'bad_time' THEN bad_line END AS first_bad_line,
       to_load
FROM verdicts
