WITH kept AS (SELECT * FROM windowed_uses JOIN location_countries USING (location) WHERE country = 'Ukraine')
SELECT (SELECT as_of FROM clock) AS time, hashtag AS value, count(*) AS metric,
       row_number() OVER (ORDER BY count(*) DESC, hashtag NULLS LAST) AS rank_no
FROM kept
WHERE window_start = (SELECT max(window_start) FROM kept WHERE closed)
GROUP BY hashtag
