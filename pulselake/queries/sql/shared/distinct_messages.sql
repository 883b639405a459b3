SELECT DISTINCT ON (account_id, value) * FROM $source
