SELECT *, 2025 AS year, 1 AS month, 30 AS day FROM workout_sessions WHERE start::DATE = DATE '2025-01-30'
