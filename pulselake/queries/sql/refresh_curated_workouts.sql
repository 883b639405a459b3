-- uses: merged_sessions, timed_sessions=merged_sessions, published_workouts
WITH changed AS (
  SELECT start FROM workout_lines
  UNION ALL
  SELECT start FROM workout_sessions
  SEMI JOIN (FROM verdicts WHERE to_load AND dataset = 'workouts') USING (account_id, export_date)
)
SELECT * EXCLUDE (account_id), EXISTS (FROM changed WHERE start::DATE = make_date(year, month, day)) AS recomputed
FROM published_workouts WHERE account_id IS NULL
