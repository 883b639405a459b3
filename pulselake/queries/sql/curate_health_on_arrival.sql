-- uses: health_lines, published_health=health_lines
FROM published_health
