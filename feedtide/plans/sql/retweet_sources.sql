WITH shares AS (
    SELECT *, regexp_extract(text, '^RT @([^:]+): ', 1) AS handle, substr(text, length(handle) + 7) AS body
    FROM timed_posts
    WHERE retweet AND post_id IS NOT NULL AND regexp_matches(text, '^RT @[^:]+: ')
), peaks AS (
    SELECT handle, body, window_start AS peak_start, count(DISTINCT post_id) AS peak_num
    FROM (SELECT handle, body, post_id, unnest(window_starts) AS window_start FROM shares)
    GROUP BY handle, body, window_start
    QUALIFY row_number() OVER (PARTITION BY handle, body ORDER BY peak_num DESC, window_start) = 1
), sources AS (
    SELECT handle, body, min(post_id) AS source_id
    FROM peaks JOIN posts ON author.ScreenName = handle
    WHERE retweet IS NOT TRUE AND created_at BETWEEN 0 AND 4102444799999
      AND (text = body OR text = '@' || in_reply_to_screen_name || ' ' || body)
    GROUP BY ALL
)
SELECT handle, body, source_id, count(DISTINCT post_id) AS retweets, count(DISTINCT author_id) AS authors,
       min(event_time) AS first_time, peak_num, peak_start
FROM shares JOIN peaks USING (handle, body) LEFT JOIN sources USING (handle, body)
GROUP BY ALL
