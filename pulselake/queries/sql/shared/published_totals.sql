-- The curated rows and sums of each day, in each state of the cleaned zone that the source lists.
SELECT state, dataset, day, count(*) AS curated_rows,
       sum(round(kcal::VARCHAR::DECIMAL(38, 20), 2))::DOUBLE AS active_kcal,
       sum(round(km::VARCHAR::DECIMAL(38, 20), 2))::DOUBLE AS distance_km
FROM (
  SELECT state, dataset, day, kcal, km FROM $source WHERE dataset = 'health'
  UNION ALL
  SELECT state, dataset, day, sum(kcal), sum(km) FROM $source WHERE workout_type IS NOT NULL
  GROUP BY state, dataset, day, workout_type
)
WHERE day IS NOT NULL GROUP BY ALL
