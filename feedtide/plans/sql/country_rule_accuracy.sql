WITH outcomes AS (
    SELECT labels.country AS label, coalesce(found.country, 'Unknown') AS prediction
    FROM location_labels AS labels LEFT JOIN location_countries AS found ON location_text = location
    WHERE labels.country IS NOT NULL
)
SELECT country, count(*) FILTER (label = country) AS labelled, count(*) FILTER (prediction = country) AS predicted,
       count(*) FILTER (label = prediction) AS correct,
       correct / nullif(predicted, 0) AS precision_rate, correct / nullif(labelled, 0) AS recall_rate
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS country FROM outcomes)
GROUP BY country
