SELECT row_number() OVER (ORDER BY num DESC, country) AS rank_no, country AS value, num AS metric
FROM window_countries
WHERE window_start = (SELECT max(window_start) FROM window_countries WHERE closed)
QUALIFY rank_no <= 20
