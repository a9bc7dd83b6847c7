SELECT post_id, location, coalesce(country, 'Unknown') AS country, coalesce(basis, 'none') AS basis
FROM flat_posts LEFT JOIN location_countries USING (location)
