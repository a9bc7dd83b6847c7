SELECT result_table, window_start::DATE AS window_date, window_start, window_end, label, count(*) AS num
FROM (
    SELECT 'total_tweet_count' AS result_table, window_start, window_end, NULL AS label FROM windowed_posts
    UNION ALL
    SELECT 'tweet_counts_per_minute', minute_start, minute_start + INTERVAL 1 MINUTE, NULL FROM timed_posts
    UNION ALL
    SELECT 'hashtag_counts', window_start, window_end, hashtag FROM windowed_uses
    UNION ALL
    SELECT 'nationality_counts', window_start, window_end, coalesce(country, 'Unknown')
    FROM windowed_posts LEFT JOIN location_countries USING (location)
    UNION ALL
    SELECT 'ukrainian_hashtag_counts', window_start, window_end, hashtag
    FROM windowed_uses JOIN location_countries USING (location) WHERE country = 'Ukraine'
)
GROUP BY ALL
