SELECT window_start, window_end, num FROM job_outputs WHERE source = 'topic' AND result_table = 'total_tweet_count'
