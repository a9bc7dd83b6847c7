WITH volumes AS (
    SELECT minute_start, count(*) AS num FROM timed_posts GROUP BY ALL
), baselines AS (
    SELECT scored.minute_start, avg(coalesce(earlier.num, 0)) AS baseline_mean,
           stddev_pop(coalesce(earlier.num, 0)) AS deviation
    FROM (SELECT minute_start, minute_start - to_minutes(unnest(range(1, 31))) AS earlier_start FROM volumes) AS scored
    LEFT JOIN volumes AS earlier ON earlier.minute_start = earlier_start
    GROUP BY scored.minute_start
), uses AS (
    SELECT minute_start, hashtag, count(*) AS num
    FROM (SELECT minute_start, unnest(hashtags) AS hashtag FROM timed_posts)
    WHERE hashtag IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT later.minute_start, later.hashtag, 30 * later.num - coalesce(sum(earlier.num), 0) AS gain
    FROM uses AS later
    LEFT JOIN uses AS earlier ON earlier.hashtag = later.hashtag AND earlier.minute_start < later.minute_start
        AND earlier.minute_start >= later.minute_start - INTERVAL 30 MINUTE
    GROUP BY later.minute_start, later.hashtag, later.num
), leaders AS (
    SELECT minute_start, first(hashtag ORDER BY gain DESC, hashtag) AS leading_hashtag FROM gains GROUP BY minute_start
)
SELECT minute_start, num, baseline_mean, (num - baseline_mean) / nullif(deviation, 0) AS z_score, leading_hashtag
FROM volumes JOIN baselines USING (minute_start) LEFT JOIN leaders USING (minute_start)
