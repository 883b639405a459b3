-- A name is an export's if the date at its start gives the whole name back.
SELECT * EXCLUDE (dashed, plain),
       CASE WHEN file_name = strftime(dashed, 'HealthAutoExport-%Y-%m-%d-%Y-%m-%d.csv') THEN 'health'
            WHEN file_name = strftime(plain, 'Workouts-%Y%m%d_000000-%Y%m%d_235959.csv') THEN 'workouts'
            ELSE 'other' END AS dataset,
       CASE dataset WHEN 'health' THEN dashed::DATE WHEN 'workouts' THEN plain::DATE END AS export_date
FROM (
  SELECT *, try_strptime(file_name[18:27], '%Y-%m-%d') AS dashed, try_strptime(file_name[10:17], '%Y%m%d') AS plain
  FROM $source
)
