WITH objects AS (
  SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value::JSON END AS body
  FROM stream_records
),
texts AS (
  SELECT *, CASE WHEN json_type(body -> 'kind') = 'VARCHAR' THEN body ->> 'kind' END AS kind,
         body ->> if(kind = 'health', 'date', 'start') AS time_text
  FROM objects
)
SELECT *,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?( [+-]\d{4})?)?')
            THEN try_strptime(replace(regexp_replace(time_text, ' [+-]\d{4}$', ''), 'T', ' '),
                              ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
       END AS time,
       CASE WHEN regexp_full_match(coalesce(value, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN body IS NULL THEN 'not_object'
            WHEN coalesce(kind, '') NOT IN ('health', 'workout') THEN 'unknown_kind'
            WHEN time IS NULL THEN 'bad_time' END AS reason
FROM texts
