SELECT num, window_start AS start, window_end AS "end", window_start AS min_start, label AS nationality
FROM job_outputs
WHERE source = 'topic' AND result_table = 'nationality_counts'
