-- What the main job reads: the captured topic, or the topic that the ingest job fills from the feed.
SELECT source, event_time, hashtags, coalesce(country, 'Unknown') AS country
FROM (
    SELECT 'topic' AS source, event_time, hashtags, location FROM topic_posts WHERE event_time IS NOT NULL
    UNION ALL
    SELECT 'feed', event_time, hashtags, location FROM timed_posts WHERE on_keyword
) LEFT JOIN location_countries USING (location)
