SELECT account_id, date::DATE AS activity_date, sum(active_energy_kj) * 0.239::DOUBLE AS active_kcal
FROM health_readings WHERE date IS NOT NULL AND active_energy_kj IS NOT NULL GROUP BY ALL
