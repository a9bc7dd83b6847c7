SELECT lag(minute_start) OVER in_order + INTERVAL 1 MINUTE AS gap_start, minute_start AS gap_end,
       date_diff('minute', gap_start, gap_end) AS minutes, lag(num) OVER in_order AS num_before, num AS num_after
FROM (SELECT minute_start, count(*) AS num FROM timed_posts GROUP BY minute_start)
WINDOW in_order AS (ORDER BY minute_start)
QUALIFY gap_start < gap_end
