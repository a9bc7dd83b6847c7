SELECT count(*) AS num, minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end
FROM timed_posts JOIN deliveries USING (delivery)
WHERE minute_start <= (SELECT as_of - INTERVAL 2 MINUTE FROM clock)
  AND (time_before IS NULL OR minute_start > time_before - INTERVAL 2 MINUTE)
GROUP BY minute_start
