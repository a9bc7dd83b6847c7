WITH delivered AS (
    SELECT event_time, location, floor(epoch(received_at) / 3600)::BIGINT AS delivery FROM topic_posts
), schedule AS (
    SELECT delivery, max(max(event_time)) OVER () AS latest,
           max(max(event_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS time_before,
           CASE WHEN row_number() OVER (ORDER BY delivery) <= count(*) OVER () // 2 THEN 'current' ELSE 'merged' END
               AS edition
    FROM delivered
    GROUP BY delivery
), windowed AS (
    SELECT edition, latest, time_before, coalesce(country, 'Unknown') AS country,
           date_trunc('minute', event_time) - to_minutes(unnest(range(10))) AS window_start
    FROM delivered JOIN schedule USING (delivery) LEFT JOIN winning_matches USING (edition, location)
)
SELECT window_start, country, count(*) AS num, count(*) FILTER (edition = 'merged') AS merged_num
FROM windowed
WHERE window_start <= latest - INTERVAL 20 MINUTE
  AND (time_before IS NULL OR window_start > time_before - INTERVAL 20 MINUTE)
GROUP BY ALL
