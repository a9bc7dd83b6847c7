SELECT partition_no, record_offset, post_id, event_time, event_time::DATE AS event_date,
       hour(event_time)::INTEGER AS event_hour, coalesce(country, 'Unknown') AS country
FROM topic_posts LEFT JOIN location_countries USING (location)
WHERE event_time IS NOT NULL
