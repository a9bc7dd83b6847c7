SELECT partition_no, record_offset, make_timestamp(epoch_us(received_at)) AS received_at,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'not_json_object'
            WHEN millis IS NULL THEN 'no_time'
            ELSE 'time_out_of_range'
       END AS reason,
       octet_length(payload) AS payload_bytes
FROM topic_posts
WHERE event_time IS NULL
