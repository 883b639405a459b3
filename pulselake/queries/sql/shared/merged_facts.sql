-- uses: history_facts, loaded_facts
FROM history_facts ANTI JOIN (FROM verdicts WHERE to_load) USING (dataset, account_id, export_date)
UNION ALL
FROM loaded_facts
