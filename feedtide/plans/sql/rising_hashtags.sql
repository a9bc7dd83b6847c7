WITH counts AS (
    SELECT window_start, window_end, hashtag, count(*) AS num FROM windowed_uses WHERE hashtag IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT later.*, coalesce(earlier.num, 0) AS previous_num, (later.num + 1) / (previous_num + 1) AS growth
    FROM counts AS later
    LEFT JOIN counts AS earlier ON earlier.hashtag = later.hashtag AND earlier.window_end = later.window_start
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY growth DESC, num DESC, hashtag) AS rank_no,
       hashtag, num, previous_num, growth
FROM compared
WHERE num > previous_num
QUALIFY rank_no <= 20
