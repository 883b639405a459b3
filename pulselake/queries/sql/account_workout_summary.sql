-- uses: timed_sessions=workout_sessions, published_workouts
FROM published_workouts WHERE account_id IS NOT NULL
