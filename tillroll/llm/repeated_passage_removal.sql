WITH windows AS (
    SELECT *,
        CASE WHEN count(*) OVER ahead = 50 THEN md5(string_agg(word, ' ') OVER ahead) END AS phrase
    FROM document_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
