-- Each two hashtags that share a row, with the rows that hold both and either.
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS num,
       max(a.holders + b.holders) - count(*) AS either
FROM hashtag_holders AS a JOIN hashtag_holders AS b ON a.row_no = b.row_no AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag
