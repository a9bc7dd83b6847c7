WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY num DESC, country) AS rank_no,
           num / sum(num) OVER (PARTITION BY window_start) AS share
    FROM window_countries
)
SELECT later.window_start, later.rank_no, later.country, later.num, later.share, earlier.rank_no AS previous_rank
FROM ranked AS later
LEFT JOIN ranked AS earlier ON earlier.country = later.country AND earlier.window_end = later.window_start
WHERE later.rank_no <= 20
