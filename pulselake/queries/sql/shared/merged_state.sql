-- uses: merged_facts
SELECT 1 AS state, * FROM merged_facts
