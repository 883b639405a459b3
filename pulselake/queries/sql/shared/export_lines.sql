-- uses: named_files=export_files
-- Line 0 is the header.
SELECT version_id, dataset, line_no, line,
       [if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw)
        FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM (
  SELECT version_id, dataset, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
  FROM (
    SELECT *, regexp_replace(content, '^\x{FEFF}', '') AS unmarked,
           [text FOR text IN regexp_split_to_array(unmarked, '\r?\n') IF text <> ''] AS lines
    FROM named_files WHERE dataset <> 'other'
  )
)
