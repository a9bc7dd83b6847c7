WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width,
        unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded, widths
    WHERE item_id IS NULL OR width = least(len(words), 10)
), hits AS (
    SELECT own.doc_id, count(DISTINCT own.start + step) AS hit_words, list(DISTINCT item.item_id::VARCHAR) AS items
    FROM windows AS own JOIN windows AS item USING (phrase), range(10) AS steps(step)
    WHERE own.doc_id IS NOT NULL AND item.item_id IS NOT NULL AND step < own.width
    GROUP BY own.doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(hit_words, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
