-- What the main job's five tables hold in the end, for each input.
SELECT * FROM job_outputs
QUALIFY result_table = 'tweet_counts_per_minute' OR window_end = max(window_end) OVER (PARTITION BY source, result_table)
