-- uses: history_facts
SELECT 'before' AS state, * FROM history_facts
UNION ALL
SELECT 'after', * FROM history_facts ANTI JOIN erasure_requests USING (account_id)
