-- The up to ten words from each position of each document, counted from 0.
SELECT doc_id, start,
       list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM {{document_words}})
