-- Posts per sliding window and country.
SELECT window_start, window_end, closed, coalesce(country, 'Unknown') AS country, count(*) AS num
FROM windowed_posts LEFT JOIN location_countries USING (location)
GROUP BY ALL
