WITH items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, width,
           unnest(list_transform(range(len(words) - width + 1), lambda n: words[n + 1:n + width])) AS words
    FROM items
), document_windows AS (
    SELECT doc_id, start, unnest((SELECT list(DISTINCT width) FROM items)) AS width, ahead FROM {{document_windows}}
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + i.width)) AS position
    FROM document_windows d JOIN item_windows i ON i.width = d.width AND i.words = d.ahead[1:d.width]
), totals AS (
    SELECT doc_id, count(DISTINCT position) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM {{document_words}} LEFT JOIN totals USING (doc_id)
