-- uses: export_lines, required_headers
WITH latest AS (
  SELECT account_id, dataset, export_date, cells
  FROM export_lines JOIN named_files USING (version_id, dataset) WHERE line_no = 0
  QUALIFY row_number() OVER (PARTITION BY account_id, file_name ORDER BY arrived_at DESC, version_id DESC) = 1
),
compared AS (
  SELECT *, lag(export_date) OVER by_date AS previous_date, lag(cells) OVER by_date AS previous
  FROM latest WINDOW by_date AS (PARTITION BY account_id, dataset ORDER BY export_date)
)
SELECT account_id, dataset, export_date, previous_date,
       coalesce(array_to_string(list_sort(list_distinct([h FOR h IN cells IF h NOT IN previous])), '|'), '') AS added,
       coalesce(array_to_string(list_sort(list_distinct([h FOR h IN previous IF h NOT IN cells])), '|'), '') AS removed,
       EXISTS (
         FROM required_headers r WHERE r.dataset = compared.dataset AND header IN previous AND header NOT IN cells
       ) AS breaking
FROM compared WHERE cells <> previous
