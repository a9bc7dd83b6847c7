-- One row per stored post and topic that tracks it, with the keywords that stand alone somewhere in its text.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, post_id, arrival, lower(replace(text, chr(65039), ' ')) AS text
    FROM flat_posts
), positions AS (
    SELECT *, unnest(generate_series(1, length(text))) AS place
    FROM texts JOIN subscriptions ON contains(text, keyword)
)
SELECT topic, post_id, arrival AS received_at, list_sort(list(DISTINCT keyword)) AS keywords
FROM positions
WHERE substr(text, place, length(keyword)) = keyword
  AND NOT regexp_matches(substr(' ' || text, place, 1) || substr(text, place + length(keyword), 1), '[\pL\pM\pN_]')
GROUP BY row_no, topic, post_id, arrival
