SELECT result_table, window_start, window_end, label, num FROM job_tables WHERE source = 'topic'
