WITH horizons AS (
    SELECT arrival, max(max(event_time)) OVER (ORDER BY arrival) AS horizon FROM timed_posts GROUP BY arrival
), requests AS (
    SELECT request_id, make_timestamp(epoch_us(requested_at)) AS asked_at
    FROM panel_requests
    WHERE panel = 'headline_count'
), asked AS (
    SELECT request_id, asked_at, date_trunc('minute', horizon - INTERVAL 10 MINUTE) AS window_end
    FROM requests ASOF LEFT JOIN horizons ON asked_at >= arrival
)
SELECT request_id, asked.window_end,
       CASE WHEN asked.window_end IS NOT NULL THEN count(*) FILTER (arrival <= asked_at) END AS known_num,
       CASE WHEN asked.window_end IS NOT NULL THEN count(arrival) END AS final_num
FROM asked LEFT JOIN windowed_posts USING (window_end)
GROUP BY request_id, asked.window_end
