WITH per_author AS (
    SELECT date_trunc('hour', event_time) AS hour_start, hashtag, author_id, count(*) AS uses,
           count(*) FILTER (retweet) AS retweets
    FROM (SELECT event_time, author_id, retweet, unnest(hashtags) AS hashtag FROM timed_posts)
    WHERE hashtag IS NOT NULL AND author_id IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start, hashtag, sum(uses)::BIGINT AS num, count(*) AS authors,
       first(author_id ORDER BY uses DESC, author_id) AS top_author_id,
       max(uses) / sum(uses) AS top_share, sum(retweets) / sum(uses) AS retweet_share
FROM per_author
GROUP BY hour_start, hashtag
