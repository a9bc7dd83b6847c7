SELECT result_table, window_start::DATE AS window_date, window_start, window_end, label, num
FROM job_windows
WHERE source = 'topic'
