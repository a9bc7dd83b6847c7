SELECT post_id, author_id, arrival AS post_received_at,
       make_timestamp(epoch_us(notices.received_at)) AS notice_received_at,
       (epoch_us(notices.received_at) - epoch_us(arrival)) / 1e6 AS lag_seconds
FROM flat_posts JOIN delete_notices AS notices USING (post_id)
WHERE lag_seconds BETWEEN -600 AND 3600
