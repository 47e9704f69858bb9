-- The counts behind the quality rules, and whether they alone reject a document.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, position, list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS 4 PRECEDING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts)
), repeated AS (
    SELECT doc_id, position FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_words
    FROM (SELECT doc_id, unnest(range(position - 4, position + 1)) AS word FROM repeated)
    GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT
    doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n_words, 0) AS n_repeat_words,
    len(words) < 10 OR 100 * n_repeat_words > 20 * len(words) AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
