WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark
),
item_windows AS (
    SELECT item_id, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS phrase
    FROM items
    WHERE size > 0
),
doc_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM items WHERE size > 0)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
        FROM doc_windows JOIN item_windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
