SELECT minute_start AS time, count(*) AS value
FROM timed_posts
WHERE minute_start >= (SELECT as_of - INTERVAL 1 HOUR FROM clock)
GROUP BY minute_start
