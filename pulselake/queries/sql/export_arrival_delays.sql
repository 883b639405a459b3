-- uses: verdicts
WITH exports AS (
  SELECT dataset, export_date, export_date + INTERVAL 1 DAY AS day_end,
         min(arrived_at) FILTER (status = 'ok') AS first_at, max(arrived_at) FILTER (to_load) AS final_at
  FROM verdicts WHERE dataset <> 'other' GROUP BY account_id, dataset, export_date
)
SELECT dataset, export_date, hours_after_midnight, count(*) AS exports,
       count(*) FILTER (first_at <= day_end + to_hours(hours_after_midnight)) AS usable,
       count(*) FILTER (final_at <= day_end + to_hours(hours_after_midnight)) AS final,
       usable / count(*) AS usable_share
FROM (SELECT *, unnest([0, 3, 6, 12, 24, 72]) AS hours_after_midnight FROM exports)
GROUP BY dataset, export_date, hours_after_midnight
