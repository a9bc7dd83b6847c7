WITH unmatched AS (SELECT * FROM flat_posts ANTI JOIN location_countries USING (location))
SELECT normalized, count(*) AS num, count(DISTINCT author_id) AS authors, min(location) AS example,
       count(*) / (SELECT count(*) FROM unmatched) AS share
FROM unmatched JOIN place_words ON location = place_words.text
WHERE normalized <> ''
GROUP BY normalized
