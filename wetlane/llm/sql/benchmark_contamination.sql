WITH docs AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM ${lowered_documents}
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 10) AS size
    FROM (SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
    FROM items WHERE len(words) > 0
), placed_words AS (
    SELECT md5(text) AS text_id, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM (SELECT DISTINCT text, words FROM docs)
), passages AS (
    SELECT text_id, start, size, array_to_string(ahead[:size], ' ') AS passage
    FROM (
        SELECT *, list(word) OVER (PARTITION BY text_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM placed_words
    ) JOIN (SELECT DISTINCT size FROM items WHERE len(words) > 0) ON len(ahead) >= size
), hits AS (
    SELECT text_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS item_ids
    FROM (SELECT text_id, item_id, unnest(range(start, start + size)) AS place FROM passages JOIN windows USING (passage))
    GROUP BY text_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    text_id IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON text_id = md5(text)
