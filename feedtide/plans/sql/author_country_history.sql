WITH moments AS (
    SELECT author_id, event_time, min(coalesce(country, 'Unknown')) AS country, count(*) AS num
    FROM timed_posts LEFT JOIN location_countries USING (location)
    WHERE author_id IS NOT NULL
    GROUP BY author_id, event_time
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY author_id, country ORDER BY event_time) AS stay
    FROM moments
)
SELECT author_id, country, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY author_id ORDER BY min(event_time)) AS valid_to,
       sum(num)::BIGINT AS num
FROM numbered
GROUP BY author_id, country, stay
