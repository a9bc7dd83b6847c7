-- Each hourly delivery, with the time up to which windows are closed before and after it, without the wait.
SELECT delivery,
       max(max(event_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS time_before,
       max(max(event_time)) OVER (ORDER BY delivery) AS time_after
FROM flat_posts
GROUP BY delivery
