WITH bucketed AS (
    SELECT step_minutes, coalesce(country, 'Unknown') AS country,
           epoch_ms(created_at // (step_minutes * 60000) * (step_minutes * 60000)) AS bucket_start
    FROM (SELECT created_at, location, unnest([1, 5, 15, 60, 1440]) AS step_minutes FROM timed_posts)
    LEFT JOIN location_countries USING (location)
)
SELECT step_minutes, bucket_start, country, count(*) AS num
FROM bucketed
GROUP BY step_minutes, bucket_start, ROLLUP (country)
