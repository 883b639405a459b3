-- uses: appended_states, published_totals=appended_states
WITH run_day AS (FROM published_totals WHERE day = DATE '2025-01-30')
SELECT run_no, name AS dataset,
       (SELECT count(*) FROM appended_states WHERE state = run_no AND dataset = name) AS cleaned_rows,
       (SELECT count(*) FROM appended_states WHERE state = run_no AND dataset = name AND day = '2025-01-30') AS day_rows,
       (SELECT coalesce(sum(curated_rows), 0)::BIGINT FROM run_day WHERE state <= run_no AND dataset = name) AS curated_rows,
       (SELECT sum(active_kcal) FROM run_day WHERE state <= run_no AND dataset = name) AS active_kcal
FROM (VALUES (1), (2)) runs(run_no), (VALUES ('health'), ('workouts')) datasets(name)
