-- uses: workout_messages, distinct_messages=workout_messages, timed_sessions=distinct_messages, published_workouts
FROM published_workouts WHERE account_id IS NOT NULL
