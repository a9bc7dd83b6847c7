-- One row per timed post and sliding window that holds it.
SELECT *, window_start + INTERVAL 10 MINUTE AS window_end,
       window_start <= (SELECT last_closed_start FROM clock) AS closed
FROM (SELECT * EXCLUDE (window_starts, text), unnest(window_starts) AS window_start FROM timed_posts)
