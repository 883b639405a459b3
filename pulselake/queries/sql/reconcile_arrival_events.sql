-- uses: upload_events
SELECT version_id,
       CASE WHEN account_id IS NULL THEN 'no_file' WHEN count(event_id) = 0 THEN 'no_event'
            ELSE 'matched' END AS status,
       account_id, files.file_name, count(event_id) AS trigger_count, min(event_time) AS first_event_time,
       floor((epoch_us(min(event_time)) - epoch_us(arrived_at)) / 1000000)::BIGINT AS delay_seconds
FROM export_files files FULL JOIN (FROM upload_events WHERE version_id IS NOT NULL) USING (version_id)
GROUP BY version_id, account_id, files.file_name, arrived_at
