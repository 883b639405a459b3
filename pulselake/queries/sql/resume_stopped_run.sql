-- uses: health_lines, workout_lines
SELECT 'health' AS dataset, date::DATE AS activity_date,
       count(*) AS cleaned_rows, count(*) AS curated_rows, count(*) AS covered_rows
FROM health_lines WHERE date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'workouts', start::DATE, count(*), count(DISTINCT workout_type), count(workout_type)
FROM workout_lines WHERE start IS NOT NULL GROUP BY ALL
