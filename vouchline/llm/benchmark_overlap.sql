-- The words of each document that lie in a 10-word window of a benchmark item, or in a whole shorter item.
WITH split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark
    )
), item_runs AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[place : place + 9], ' ') AS run
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place FROM split WHERE is_item)
    WHERE len(words) > 0
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE NOT is_item)
), document_runs AS (
    SELECT doc_id, place, width, array_to_string(words[:width], ' ') AS run
    FROM ahead, (SELECT DISTINCT width FROM item_runs)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM document_runs JOIN item_runs USING (width, run)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
