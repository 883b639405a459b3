SELECT time_bucket(INTERVAL 2 MINUTE, arrived_at) AS window_start, count(*) AS deliveries,
       count(DISTINCT record_id) AS records, count(DISTINCT account_id) AS accounts,
       sum(coalesce(strlen(value), 0))::BIGINT AS total_bytes, max(coalesce(strlen(value), 0)) AS max_bytes
FROM stream_records GROUP BY ALL
