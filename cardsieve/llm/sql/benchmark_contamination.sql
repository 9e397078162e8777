WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, words[place:place + 9] AS passage
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM worded WHERE is_item)
    WHERE place <= greatest(len(words) - 9, 1)
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM worded
    WHERE NOT is_item
), outlooks AS (
    SELECT doc_id, place, list(word) OVER next_ten AS ahead
    FROM places
    WINDOW next_ten AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), document_windows AS (
    SELECT doc_id, place, ahead[1:width] AS passage
    FROM outlooks JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(ahead)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
    FROM document_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
