-- Every match of a gazetteer entry in a text that does not lie inside a longer one.
WITH entries AS (
    SELECT * FROM gazetteer_editions JOIN place_words ON name = text
), positions AS (
    SELECT text, words, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM place_words
), matches AS (
    SELECT edition, positions.text AS location, start, start + len(entries.words) AS stop, kind, country, priority
    FROM positions JOIN entries ON word = entries.words[1]
    WHERE positions.words[start : start + len(entries.words) - 1] = entries.words
)
SELECT * FROM matches AS shorter
WHERE NOT EXISTS (
    SELECT 1 FROM matches AS longer
    WHERE longer.edition = shorter.edition AND longer.location = shorter.location
      AND longer.start <= shorter.start AND longer.stop >= shorter.stop
      AND longer.stop - longer.start > shorter.stop - shorter.start
)
