-- Where the three basic license phrases stand in each document.
WITH places AS (
    SELECT doc_id, start,
           CASE WHEN ahead[1:2] = ['cc', 'by'] THEN 'cc-by'
                WHEN ahead[1:3] = ['general', 'public', 'license'] THEN 'gpl'
                WHEN ahead[1:3] = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM {{document_windows}}
    WHERE label IS NOT NULL
)
SELECT
    doc_id, n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM {{document_words}}) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
