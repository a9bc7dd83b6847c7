SELECT country, window_end, num, level, lag(level) OVER (PARTITION BY country ORDER BY window_end) AS previous_level
FROM (SELECT *, CASE WHEN num >= 80 THEN 'red' ELSE 'green' END AS level FROM window_countries WHERE closed)
QUALIFY level IS DISTINCT FROM previous_level
