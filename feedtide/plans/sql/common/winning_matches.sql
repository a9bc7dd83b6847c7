-- The match that decides each text's country, in each edition of the gazetteer.
SELECT edition, location, country, CASE WHEN kind = 'country' THEN 'named' ELSE 'implied' END AS basis
FROM place_matches
QUALIFY row_number() OVER (
    PARTITION BY edition, location ORDER BY kind <> 'country', start, priority DESC NULLS LAST, country) = 1
