-- uses: verdicts
WITH types AS (
  SELECT dataset, header,
         CASE WHEN count(text) = 0 THEN 'empty'
              WHEN count(number) FILTER (regexp_full_match(cell, '[+-]?\d+')) = count(*) THEN 'integer'
              WHEN count(number) = count(text) THEN 'float' ELSE 'text' END AS type
  FROM export_cells WHERE version_id IN (SELECT version_id FROM verdicts WHERE status = 'ok')
  GROUP BY version_id, dataset, header
)
SELECT dataset, header,
       count(*) FILTER (type = 'empty') AS empty_versions, count(*) FILTER (type = 'integer') AS integer_versions,
       count(*) FILTER (type = 'float') AS float_versions, count(*) FILTER (type = 'text') AS text_versions,
       arg_max(type, list_position(['empty', 'integer', 'float', 'text'], type)) AS widest_type
FROM types GROUP BY ALL
