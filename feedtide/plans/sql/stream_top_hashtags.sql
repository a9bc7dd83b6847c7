SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, hashtag) AS rank_no,
       hashtag, count(*) AS num
FROM windowed_uses
WHERE closed AND hashtag IS NOT NULL
GROUP BY window_start, window_end, hashtag
QUALIFY rank_no <= 20
