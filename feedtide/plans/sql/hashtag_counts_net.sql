SELECT window_start, hashtag, count(*) AS num, count(DISTINCT post_id) AS distinct_posts,
       count(DISTINCT post_id) FILTER (live) AS live_posts,
       count(DISTINCT post_id) FILTER (live AND retweet IS NOT TRUE) AS original_posts
FROM (SELECT *, post_id NOT IN (SELECT post_id FROM delete_notices) AS live FROM windowed_uses)
GROUP BY window_start, hashtag
