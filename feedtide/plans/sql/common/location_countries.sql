-- The country of each text that has a match in the current gazetteer.
SELECT location, country, basis FROM winning_matches WHERE edition = 'current'
