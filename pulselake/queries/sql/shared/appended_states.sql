-- uses: history_facts, loaded_facts
FROM (VALUES (1), (2)) runs(state), history_facts
UNION ALL
FROM (VALUES (1), (2), (2)) copies(state), loaded_facts WHERE export_date = DATE '2025-01-30'
