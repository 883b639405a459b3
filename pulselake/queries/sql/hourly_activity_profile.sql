SELECT isodow(date)::INT AS weekday, hour(date)::INT AS hour_of_day, count(DISTINCT account_id) AS accounts,
       count(DISTINCT (account_id, date::DATE)) AS account_hours,
       sum(active_energy_kj) * 0.239::DOUBLE / account_hours AS mean_active_kcal,
       avg((heart_rate_max_bpm + heart_rate_min_bpm) / 2) AS mean_mid_bpm
FROM (FROM health_readings QUALIFY count(DISTINCT hour(date)) OVER (PARTITION BY account_id, date::DATE) >= 2)
GROUP BY weekday, hour_of_day
