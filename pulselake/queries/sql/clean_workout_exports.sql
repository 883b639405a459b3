-- uses: workout_lines
SELECT *, year(start)::INT AS year, month(start)::INT AS month, day(start)::INT AS day FROM workout_lines
