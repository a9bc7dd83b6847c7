SELECT author_id, screen_name, location, followers, coalesce(country, 'Unknown') AS country,
       min(event_time) OVER by_author AS first_time, max(event_time) OVER by_author AS last_time,
       count(*) OVER by_author AS num
FROM timed_posts LEFT JOIN location_countries USING (location)
WHERE author_id IS NOT NULL
WINDOW by_author AS (PARTITION BY author_id)
QUALIFY row_number() OVER (
    by_author ORDER BY created_at DESC, arrival DESC, followers DESC NULLS LAST,
                       screen_name DESC NULLS LAST, location DESC NULLS LAST) = 1
