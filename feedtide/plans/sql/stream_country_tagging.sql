SELECT partition_no, record_offset, location, coalesce(country, 'Unknown') AS country
FROM topic_posts LEFT JOIN location_countries USING (location)
