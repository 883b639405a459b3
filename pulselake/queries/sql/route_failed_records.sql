-- uses: checked_records
SELECT record_id, account_id, value, if(reason IS NULL, 'data', 'errors') AS route, reason FROM checked_records
