SELECT delivery, rows_read, rows_without_time,
       (SELECT count(DISTINCT minute_start) FROM timed_posts WHERE timed_posts.delivery <= runs.delivery) AS minute_rows,
       (SELECT count(DISTINCT window_end) FROM counted_posts
        WHERE window_end <= time_after - INTERVAL 10 MINUTE
          AND (time_before IS NULL OR window_end > time_before - INTERVAL 10 MINUTE)) AS window_rows
FROM deliveries AS runs
JOIN (
    SELECT delivery, count(*) AS rows_read, count(*) - count(event_time) AS rows_without_time
    FROM flat_posts GROUP BY delivery
) USING (delivery)
