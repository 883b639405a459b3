-- uses: verdicts
SELECT version_id, line_no, header,
       CASE WHEN header = 'Workout Type' THEN NULL
            WHEN is_time_column THEN if(time IS NULL, 'bad_time', NULL)
            WHEN header = 'Duration' THEN if(regexp_full_match(cell, '\d{1,6}:[0-5]\d:[0-5]\d'), NULL, 'bad_duration')
            WHEN number IS NULL THEN 'bad_number'
            WHEN header = 'Step Count' AND whole IS NULL THEN 'not_whole' END AS problem,
       cell, line
FROM export_cells SEMI JOIN required_headers USING (dataset, header)
WHERE text IS NOT NULL AND problem IS NOT NULL
  AND version_id IN (SELECT version_id FROM verdicts WHERE status IN ('ok', 'bad_time'))
