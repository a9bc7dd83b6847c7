SELECT location, coalesce(earlier.country, 'Unknown') AS old_country,
       coalesce(merged.country, 'Unknown') AS new_country, count(*) AS num
FROM flat_posts
LEFT JOIN location_countries AS earlier USING (location)
LEFT JOIN (SELECT * FROM winning_matches WHERE edition = 'merged') AS merged USING (location)
WHERE old_country <> new_country
GROUP BY ALL
