SELECT DISTINCT event_id, event_time, version_id, detail.object.key AS object_key,
       split_part(object_key, '/', -1) AS file_name
FROM object_events
WHERE source = 'aws.s3' AND detail_type = 'Object Created' AND detail.bucket.name = 'raw-zone'
