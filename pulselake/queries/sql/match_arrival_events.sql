-- uses: upload_events, named_files=upload_events
SELECT event_id, event_time, version_id, object_key, dataset, export_date FROM named_files
