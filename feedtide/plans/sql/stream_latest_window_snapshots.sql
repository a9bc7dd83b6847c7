WITH counts AS (
    SELECT window_start, window_end, hashtag, count(*) AS num
    FROM (SELECT window_start, window_end, unnest(hashtags) AS hashtag FROM counted_posts)
    GROUP BY ALL
)
SELECT delivery, window_start, window_end, hashtag, num
FROM deliveries JOIN counts ON window_end <= time_after - INTERVAL 10 MINUTE
QUALIFY window_end = max(window_end) OVER (PARTITION BY delivery)
