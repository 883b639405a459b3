SELECT workout_type, canonical,
       first_value(workout_type) OVER (PARTITION BY canonical ORDER BY sessions DESC, workout_type) AS preferred,
       sessions, count(*) OVER (PARTITION BY canonical) AS spellings,
       (sum(sessions) OVER (PARTITION BY canonical))::BIGINT AS group_sessions
FROM (
  SELECT workout_type, count(*) AS sessions,
         trim(regexp_replace(lower(nfc_normalize(workout_type)), '[ \t\r\n]+', ' ', 'g'), ' ') AS canonical
  FROM workout_sessions WHERE workout_type IS NOT NULL GROUP BY workout_type
)
