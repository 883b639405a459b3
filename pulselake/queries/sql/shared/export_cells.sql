-- uses: export_headers
SELECT version_id, dataset, line_no, line, header, cells[position] AS cell,
       header = if(dataset = 'health', 'Date', 'Start') AS is_time_column,
       CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') THEN cell END AS text,
       CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number,
       CASE WHEN number = floor(number) AND abs(number) < 2 ** 53 THEN try_cast(number AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?( [+-]\d{4})?)?')
            THEN try_strptime(replace(regexp_replace(cell, ' [+-]\d{4}$', ''), 'T', ' '),
                              ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
       END AS time
FROM export_lines
JOIN (SELECT version_id, header, min(position) AS position FROM export_headers GROUP BY ALL) USING (version_id)
WHERE line_no > 0
