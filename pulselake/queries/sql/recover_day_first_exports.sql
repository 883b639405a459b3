-- uses: verdicts
WITH times AS (
  SELECT version_id, line_no, account_id, verdicts.dataset, text,
         CASE WHEN regexp_full_match(cell, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              THEN try_strptime(cell, '%d/%m/%Y %H:%M:%S') END AS event_time
  FROM export_cells JOIN verdicts USING (version_id) WHERE is_time_column AND status IN ('ok', 'bad_time')
)
SELECT * EXCLUDE (text), year(event_time)::INT AS year, month(event_time)::INT AS month, day(event_time)::INT AS day
FROM times
WINDOW version AS (PARTITION BY version_id)
QUALIFY count(event_time) OVER version > 0 AND count(event_time) OVER version = count(text) OVER version
