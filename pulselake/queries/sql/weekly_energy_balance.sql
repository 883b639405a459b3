WITH days AS (
  SELECT account_id, date::DATE AS day, sum(dietary_energy_kj) * 0.239::DOUBLE AS consumed,
         sum(resting_energy_kj + active_energy_kj) * 0.239::DOUBLE AS spent
  FROM health_readings WHERE date IS NOT NULL GROUP BY ALL
),
weeks AS (
  SELECT account_id, date_trunc('week', day)::DATE AS week_start, count(*)::INT AS logged_days,
         sum(consumed) AS consumed_kcal, sum(spent) AS spent_kcal, sum(consumed) - sum(spent) AS balance_kcal
  FROM days WHERE consumed IS NOT NULL AND spent IS NOT NULL GROUP BY ALL
)
SELECT *, sum(balance_kcal) OVER (PARTITION BY account_id ORDER BY week_start) AS running_balance_kcal FROM weeks
