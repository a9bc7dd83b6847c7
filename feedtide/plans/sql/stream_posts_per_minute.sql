SELECT num, window_start, window_end
FROM job_outputs
WHERE source = 'topic' AND result_table = 'tweet_counts_per_minute'
