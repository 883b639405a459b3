-- uses: loaded_cells
SELECT account_id, export_date, line_no, header AS metric, date, number AS amount
FROM (SELECT *, max(time) FILTER (is_time_column) OVER (PARTITION BY version_id, line_no) AS date FROM loaded_cells)
ANTI JOIN required_headers USING (dataset, header)
WHERE dataset = 'health' AND number IS NOT NULL
