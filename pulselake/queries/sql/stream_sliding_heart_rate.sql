-- uses: health_messages
SELECT account_id, time_bucket(INTERVAL 5 MINUTE, date) - to_minutes(back) AS window_start, count(*) AS messages,
       max(heart_rate_max_bpm) AS peak_bpm, avg((heart_rate_max_bpm + heart_rate_min_bpm) / 2) AS mean_mid_bpm,
       sum(active_energy_kj) * 0.239::DOUBLE AS active_kcal
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM health_messages) GROUP BY ALL
