SELECT (SELECT as_of FROM clock) AS time, window_start, window_end, count(*) AS value
FROM windowed_posts
WHERE closed
GROUP BY window_start, window_end
ORDER BY window_start DESC
LIMIT 1
