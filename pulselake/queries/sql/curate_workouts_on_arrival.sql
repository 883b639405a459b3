-- uses: workout_lines, timed_sessions=workout_lines, published_workouts
SELECT * EXCLUDE (account_id) FROM published_workouts WHERE account_id IS NULL
