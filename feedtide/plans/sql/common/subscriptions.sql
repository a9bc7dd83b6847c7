-- Each topic's distinct cleaned keywords.
SELECT DISTINCT topic, cleaned AS keyword
FROM (SELECT topic, lower(trim(replace(keyword, chr(65039), ' '), ' ')) AS cleaned FROM tracked_keywords)
WHERE cleaned <> ''
