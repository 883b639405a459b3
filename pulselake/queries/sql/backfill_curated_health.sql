-- uses: published_health=health_readings
FROM published_health
