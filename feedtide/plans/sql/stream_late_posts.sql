SELECT window_start, window_end, count(*) AS num FROM counted_posts WHERE closed GROUP BY ALL
