WITH RECURSIVE links AS (
    SELECT unnest([hashtag_a, hashtag_b]) AS source, unnest([hashtag_b, hashtag_a]) AS target
    FROM shared_hashtags
    WHERE num >= 3 AND 10 * num >= either
), reachable AS (
    SELECT hashtag, holders, hashtag AS reached FROM hashtag_holders
    UNION
    SELECT hashtag, holders, target FROM reachable JOIN links ON reached = source
)
SELECT hashtag, holders AS num, min(reached) AS cluster_name, count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reachable
GROUP BY hashtag, holders
