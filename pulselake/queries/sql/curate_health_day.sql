-- uses: published_health=health_readings
FROM published_health WHERE data::DATE = DATE '2025-01-30'
