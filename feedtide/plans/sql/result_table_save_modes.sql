SELECT num, window_start AS start, window_end AS "end", window_start AS min_start, country AS nationality
FROM window_countries
WHERE NOT closed OR window_start = (SELECT max(window_start) FROM window_countries WHERE closed)
