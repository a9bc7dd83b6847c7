-- The words of every location and place name. The replacements supply the two special cases of lower-casing.
SELECT text, words, coalesce(array_to_string(words, ' '), '') AS normalized
FROM (
    SELECT text, regexp_extract_all(
        lower(regexp_replace(replace(replace(text, chr(65039), ' '), 'İ', 'i' || chr(775)), '(\pL)Σ($|\PL)', '\1ς\2', 'g')),
        '[\pL\pM\pN]+') AS words
    FROM (
        SELECT location AS text FROM flat_posts
        UNION SELECT location FROM topic_posts
        UNION SELECT location_text FROM location_labels
        UNION SELECT name FROM gazetteer_editions
    )
)
