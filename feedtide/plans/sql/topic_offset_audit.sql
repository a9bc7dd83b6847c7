SELECT partition_no, min(record_offset) AS first_offset, max(record_offset) AS last_offset, count(*) AS records,
       last_offset - first_offset + 1 - records AS missing_offsets,
       count(*) FILTER (record_offset - previous_offset > 1) AS gaps,
       count(record_key) - count(DISTINCT record_key) AS redelivered
FROM (SELECT *, lag(record_offset) OVER (PARTITION BY partition_no ORDER BY record_offset) AS previous_offset FROM post_topic)
GROUP BY partition_no
