-- Each post row's distinct, non-null hashtags, with the number of rows that hold each.
SELECT *, count(*) OVER (PARTITION BY hashtag) AS holders
FROM (
    SELECT row_no, unnest(list_distinct(hashtags)) AS hashtag
    FROM (SELECT row_number() OVER () AS row_no, hashtags FROM flat_posts)
)
