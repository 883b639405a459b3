SELECT 'health' AS dataset, strftime(date, 'year=%Y/month=%-m/day=%-d') AS partition_path,
       count(*) AS row_count, 15 AS column_count
FROM health_readings WHERE date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'workouts', strftime(start, 'year=%Y/month=%-m/day=%-d'), count(DISTINCT workout_type), 12
FROM workout_sessions WHERE start IS NOT NULL AND workout_type IS NOT NULL GROUP BY ALL
