SELECT result_table, count(num) AS num_rows, coalesce(sum(num), 0)::BIGINT AS total, max(window_end) AS last_window_end
FROM (
    SELECT unnest(['total_tweet_count', 'tweet_counts_per_minute', 'hashtag_counts',
                   'nationality_counts', 'ukrainian_hashtag_counts']) AS result_table
) LEFT JOIN (SELECT * FROM job_outputs WHERE source = 'topic') USING (result_table)
GROUP BY result_table
