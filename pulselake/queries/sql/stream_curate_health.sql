-- uses: health_messages, distinct_messages=health_messages, published_health=distinct_messages
FROM published_health
