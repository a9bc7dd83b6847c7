-- The five panels over those tables, as of each input's greatest time.
WITH shown AS (
    SELECT source, label, num,
           CASE result_table
               WHEN 'total_tweet_count' THEN 'headline_count'
               WHEN 'tweet_counts_per_minute' THEN 'minute_series'
               WHEN 'nationality_counts' THEN 'top_countries'
               WHEN 'hashtag_counts' THEN 'hashtag_ranking'
               ELSE 'country_hashtag_ranking'
           END AS panel,
           CASE WHEN panel = 'minute_series' THEN window_start ELSE as_of END AS time
    FROM job_tables JOIN (SELECT source, max(event_time) AS as_of FROM job_inputs GROUP BY source) USING (source)
    WHERE panel <> 'minute_series' OR window_start >= as_of - INTERVAL 1 HOUR
)
SELECT *, row_number() OVER (PARTITION BY source, panel ORDER BY time, num DESC, label NULLS LAST) AS row_no
FROM shown
QUALIFY panel <> 'top_countries' OR row_no <= 20
