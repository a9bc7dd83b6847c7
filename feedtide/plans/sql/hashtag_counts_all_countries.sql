SELECT window_start, window_end, coalesce(country, 'Unknown') AS country, hashtag, count(*) AS num
FROM windowed_uses LEFT JOIN location_countries USING (location)
GROUP BY ALL
