WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS length FROM texts WHERE is_item AND len(words) > 0
), places AS (
    SELECT is_item, id, n_words, start,
           list(word) OVER (PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
          FROM texts)
), phrases AS (
    SELECT is_item, id, n_words, start, length, array_to_string(ahead[1:length], ' ') AS phrase
    FROM places JOIN lengths ON length <= len(ahead)
), hits AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.start, doc.start + doc.length)) AS word
    FROM phrases doc JOIN phrases item USING (phrase)
    WHERE NOT doc.is_item AND item.is_item AND item.length = least(item.n_words, 13)
), counted AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN counted USING (id)
WHERE NOT is_item
