-- Each document without the words of 50-word windows that a document with a smaller id also holds.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
            AS passage
    FROM placed
    QUALIFY place + 49 <= n_words
), repeats AS (
    SELECT doc_id, place, true AS starts_repeat FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), kept AS (
    SELECT doc_id, place, word
    FROM placed LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
