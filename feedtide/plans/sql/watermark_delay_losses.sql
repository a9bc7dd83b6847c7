WITH delays AS (
    SELECT unnest([1, 2, 5, 10, 20, 60]) AS delay_minutes
), batches AS (
    SELECT date_trunc('minute', arrival) AS batch, max(event_time) AS latest FROM timed_posts GROUP BY batch
), with_horizon AS (
    SELECT window_starts, horizon
    FROM timed_posts
    JOIN (
        SELECT batch, max(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
        FROM batches
    ) ON batch = date_trunc('minute', arrival)
), losses AS (
    SELECT delay_minutes,
           len([1 FOR opening IN window_starts IF opening + to_minutes(10 + delay_minutes) <= horizon]) AS lost
    FROM delays LEFT JOIN with_horizon ON true
)
SELECT delay_minutes, count(*) FILTER (lost = 0) AS complete_posts,
       count(*) FILTER (lost BETWEEN 1 AND 9) AS partly_lost_posts, count(*) FILTER (lost = 10) AS lost_posts,
       coalesce(sum(lost), 0)::BIGINT AS lost_windows
FROM losses
GROUP BY delay_minutes
