SELECT location, country, candidates, count(*) AS num
FROM flat_posts
JOIN location_countries USING (location)
JOIN (
    SELECT location, list_sort(list(DISTINCT country)) AS candidates
    FROM place_matches WHERE edition = 'current' GROUP BY location
) USING (location)
WHERE len(candidates) > 1
GROUP BY ALL
