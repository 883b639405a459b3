-- uses: upload_events
FROM main.export_files SEMI JOIN upload_events USING (version_id)
