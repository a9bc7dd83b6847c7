SELECT replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
       CASE node.type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'integer'
           WHEN 'UBIGINT' THEN 'integer'
           WHEN 'DOUBLE' THEN 'number'
           ELSE lower(node.type)
       END AS json_type,
       count(DISTINCT (partition_no, record_offset)) AS records,
       make_timestamp(epoch_us(min(received_at))) AS first_received_at
FROM topic_objects, json_tree(body) AS node
WHERE node.fullkey <> '$'
GROUP BY 1, 2
