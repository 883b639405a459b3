WITH days AS (
  SELECT account_id, date::DATE AS day, round(sum(active_energy_kj), 3) AS active,
         round(sum(walking__running_distance_km), 3) AS distance, max(heart_rate_max_bpm) AS high,
         min(heart_rate_min_bpm) AS low, round(sum(resting_energy_kj), 3) AS resting
  FROM health_readings WHERE date IS NOT NULL GROUP BY ALL
),
ranks AS (
  SELECT account_id, day, measure,
         rank() OVER (PARTITION BY measure ORDER BY value)
           + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS place
  FROM (FROM days WHERE COLUMNS(*) IS NOT NULL) UNPIVOT (value FOR measure IN (active, distance, high, low, resting))
),
names AS (SELECT unnest(['active', 'distance', 'high', 'low', 'resting']) AS name),
found AS (
  SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n, corr(a.place, b.place) AS coefficient
  FROM ranks a JOIN ranks b USING (account_id, day) GROUP BY ALL
)
SELECT measure_a, measure_b, coalesce(n, 0) AS account_days,
       CASE WHEN isfinite(coefficient) THEN coefficient END AS rank_correlation
FROM (SELECT a.name AS measure_a, b.name AS measure_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN found USING (measure_a, measure_b)
