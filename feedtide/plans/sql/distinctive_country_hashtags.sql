WITH counts AS (
    SELECT coalesce(country, 'Unknown') AS country, hashtag, count(*) AS num
    FROM (SELECT location, unnest(hashtags) AS hashtag FROM flat_posts) LEFT JOIN location_countries USING (location)
    WHERE hashtag IS NOT NULL
    GROUP BY ALL
), lifted AS (
    SELECT *, num * sum(num) OVER ()
              / (sum(num) OVER (PARTITION BY country) * sum(num) OVER (PARTITION BY hashtag)) AS lift
    FROM counts
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY lift DESC, num DESC, hashtag) AS rank_no,
       hashtag, num, lift
FROM lifted
WHERE num >= 3
QUALIFY rank_no <= 20
