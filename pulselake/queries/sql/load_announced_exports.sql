-- uses: announced_files, export_files=announced_files, merged_state, published_totals=merged_state
SELECT dataset, day AS activity_date, count(*) AS cleaned_rows, count(*) FILTER (loaded) AS loaded_rows,
       count(DISTINCT (account_id, export_date)) FILTER (loaded) AS loaded_exports,
       coalesce(curated_rows, 0) AS curated_rows, active_kcal, distance_km
FROM merged_facts LEFT JOIN published_totals USING (dataset, day)
WHERE day IS NOT NULL GROUP BY ALL
