-- The greatest post time, and the latest start of a window that it closes.
SELECT max(event_time) AS as_of, max(event_time) - INTERVAL 20 MINUTE AS last_closed_start
FROM timed_posts
