SELECT *,
       CASE WHEN regexp_full_match(duration, '\d{1,6}:[0-5]\d:[0-5]\d')
            THEN split_part(duration, ':', 1)::BIGINT * 3600 + split_part(duration, ':', 2)::BIGINT * 60
                 + split_part(duration, ':', 3)::BIGINT END AS seconds,
       start + to_seconds(seconds) AS end_time
FROM $source
