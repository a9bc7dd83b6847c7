WITH ranges AS (
    SELECT request_id, make_timestamp(epoch_us(coalesce(range_to, requested_at))) AS range_end,
           coalesce(make_timestamp(epoch_us(range_from)), range_end - INTERVAL 1 HOUR) AS range_start
    FROM panel_requests
    WHERE panel = 'minute_series'
)
SELECT request_id, count(num) AS points, coalesce(sum(num), 0)::BIGINT AS total, max(num) AS peak,
       arg_max(num, minute_start) AS last_num
FROM ranges
LEFT JOIN (SELECT minute_start, count(*) AS num FROM timed_posts GROUP BY minute_start)
    ON minute_start BETWEEN range_start AND range_end
GROUP BY request_id
