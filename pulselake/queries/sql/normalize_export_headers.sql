-- uses: export_headers
WITH names AS (
  SELECT *, lower(replace(regexp_replace(header, '[^A-Za-z0-9\t-\r\x{85}\p{Z}]', '', 'g'), ' ', '_')) AS cleaned_name
  FROM export_headers
)
SELECT dataset, header, cleaned_name,
       count(DISTINCT version_id) AS versions, count(DISTINCT version_id) FILTER (uses > 1) AS colliding_versions
FROM (SELECT *, count(*) OVER (PARTITION BY version_id, cleaned_name) AS uses FROM names)
GROUP BY ALL
