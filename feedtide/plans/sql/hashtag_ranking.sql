SELECT (SELECT as_of FROM clock) AS time, hashtag AS value, count(*) AS metric,
       row_number() OVER (ORDER BY count(*) DESC, hashtag NULLS LAST) AS rank_no
FROM windowed_uses
WHERE window_start = (SELECT max(window_start) FROM windowed_uses WHERE closed)
GROUP BY hashtag
