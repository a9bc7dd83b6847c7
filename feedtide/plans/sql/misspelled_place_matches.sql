WITH texts AS (
    SELECT normalized, count(*) AS num
    FROM flat_posts ANTI JOIN location_countries USING (location) JOIN place_words ON location = place_words.text
    WHERE length(normalized) >= 5
    GROUP BY normalized
), names AS (
    SELECT DISTINCT normalized AS place_name, country
    FROM gazetteer JOIN place_words ON name = text
    WHERE length(normalized) >= 5
), similar_texts AS (
    -- One edit leaves the first two or the last two characters as they are.
    SELECT * FROM texts JOIN names ON left(normalized, 2) = left(place_name, 2)
    UNION
    SELECT * FROM texts JOIN names ON right(normalized, 2) = right(place_name, 2)
), edits AS (
    SELECT *, left(normalized, place - 1) || substr(normalized, place + 1) AS shorter_text,
           left(place_name, place - 1) || substr(place_name, place + 1) AS shorter_name
    FROM (SELECT *, unnest(generate_series(1, length(place_name) + 1)) AS place FROM similar_texts)
)
SELECT DISTINCT normalized, place_name, country, num
FROM edits
WHERE normalized <> place_name AND (shorter_text IN (place_name, shorter_name) OR shorter_name = normalized)
