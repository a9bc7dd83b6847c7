WITH tagged AS (
    SELECT event_time, hashtags, coalesce(country, 'Unknown') AS country,
           floor(epoch(received_at) / 3600)::BIGINT AS delivery
    FROM topic_posts LEFT JOIN location_countries USING (location)
    WHERE event_time IS NOT NULL
), labelled AS (
    SELECT delivery, event_time, 'total_tweet_count' AS result_table, [NULL::VARCHAR] AS labels FROM tagged
    UNION ALL SELECT delivery, event_time, 'hashtag_counts', hashtags FROM tagged
    UNION ALL SELECT delivery, event_time, 'nationality_counts', [country] FROM tagged
    UNION ALL SELECT delivery, event_time, 'ukrainian_hashtag_counts', hashtags FROM tagged WHERE country = 'Ukraine'
), clocks AS (
    SELECT result_table, delivery, max(max(event_time)) OVER (PARTITION BY result_table) AS latest,
           max(max(event_time)) OVER (PARTITION BY result_table ORDER BY delivery
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS time_before
    FROM labelled
    GROUP BY result_table, delivery
), windowed AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(10))) AS window_start
    FROM labelled JOIN clocks USING (result_table, delivery)
), counted AS (
    SELECT *, unnest(labels) AS label FROM windowed
    WHERE window_start <= latest - INTERVAL 20 MINUTE
      AND (time_before IS NULL OR window_start > time_before - INTERVAL 20 MINUTE)
)
SELECT result_table, window_start, window_start + INTERVAL 10 MINUTE AS window_end, label, count(*) AS num
FROM counted
GROUP BY ALL
UNION ALL
SELECT result_table, window_start, window_end, label, num
FROM job_outputs
WHERE source = 'topic' AND result_table = 'tweet_counts_per_minute'
