-- uses: health_messages
SELECT account_id, count(*) AS messages, count(*) FILTER (lag > 0) AS out_of_order,
       count(*) FILTER (lag > 600) AS over_10_minutes, count(*) FILTER (lag > 3600) AS over_1_hour,
       max(lag) AS max_lag_seconds
FROM (
  SELECT account_id,
         date_diff('second', date, max(date) OVER (PARTITION BY account_id ORDER BY arrived_at, record_id)) AS lag
  FROM health_messages
)
GROUP BY ALL
