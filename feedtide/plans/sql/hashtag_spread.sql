WITH firsts AS (
    SELECT hashtag, country, count(*) AS num, min(event_time) AS first_time
    FROM (SELECT location, event_time, unnest(hashtags) AS hashtag FROM timed_posts)
    JOIN location_countries USING (location)
    WHERE hashtag IS NOT NULL AND country <> 'Unknown'
    GROUP BY hashtag, country
)
SELECT *, date_diff('second', min(first_time) OVER (PARTITION BY hashtag), first_time) AS lag_seconds,
       row_number() OVER (PARTITION BY hashtag ORDER BY first_time, country) AS reach_order
FROM firsts
