WITH uses AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY hashtag ORDER BY event_time)
                                    + INTERVAL 10 MINUTE, true) AS opens
    FROM (SELECT event_time, unnest(hashtags) AS hashtag FROM timed_posts)
    WHERE hashtag IS NOT NULL
)
SELECT hashtag, min(event_time) AS episode_start, max(event_time) + INTERVAL 10 MINUTE AS episode_end, count(*) AS num
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hashtag ORDER BY event_time) AS episode FROM uses)
GROUP BY hashtag, episode
HAVING episode_end <= (SELECT as_of - INTERVAL 10 MINUTE FROM clock)
