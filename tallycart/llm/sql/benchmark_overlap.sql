WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), numbered AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.id, CAST(item.id AS VARCHAR) AS item, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM numbered doc JOIN numbered item USING (passage) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id) WHERE NOT is_item
