-- uses: health_lines
SELECT *, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day FROM health_lines
