WITH streamed AS (
    SELECT window_start, coalesce(country, 'Unknown') AS country, count(*) AS counted
    FROM counted_posts LEFT JOIN location_countries USING (location)
    GROUP BY ALL
)
SELECT window_start, country, coalesce(counted, 0) AS streamed_num, num AS recounted_num,
       CASE WHEN counted IS NULL THEN 'insert' ELSE 'update' END AS repair
FROM window_countries LEFT JOIN streamed USING (window_start, country)
WHERE closed AND streamed_num <> num
