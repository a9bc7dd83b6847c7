-- One row per hashtag use and sliding window that holds it.
SELECT window_start, window_end, closed, delivery, post_id, retweet, location, unnest(hashtags) AS hashtag
FROM windowed_posts
