-- uses: workout_lines
FROM workout_sessions ANTI JOIN (FROM verdicts WHERE to_load AND dataset = 'workouts') USING (account_id, export_date)
UNION ALL
FROM workout_lines
