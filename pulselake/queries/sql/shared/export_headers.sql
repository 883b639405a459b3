-- uses: export_lines
SELECT version_id, dataset, generate_subscripts(cells, 1) AS position, unnest(cells) AS header
FROM export_lines WHERE line_no = 0
