SELECT window_start, window_end,
       count(DISTINCT (post_id, event_time)) FILTER (post_id IS NOT NULL) + count(*) FILTER (post_id IS NULL) AS num
FROM windowed_posts
WHERE closed
GROUP BY window_start, window_end
