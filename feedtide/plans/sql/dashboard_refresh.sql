SELECT panel, row_no, time, label, num FROM job_panels WHERE source = 'topic'
