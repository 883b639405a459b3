-- uses: timed_sessions=workout_sessions, published_workouts
SELECT * EXCLUDE (account_id) FROM published_workouts WHERE account_id IS NULL
