SELECT record_id, account_id, arrived_at, value FROM stream_records
