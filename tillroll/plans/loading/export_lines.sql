-- Every raw line. document is its text if that is one JSON object, else null.
SELECT
    *,
    CASE WHEN json_valid(doc) AND regexp_matches(doc, '^\s*\{') THEN doc END AS document
FROM (
    SELECT 'users' AS export_name, line_id, file_name, doc FROM user_docs
    UNION ALL SELECT 'brands', line_id, file_name, doc FROM brand_docs
    UNION ALL SELECT 'receipts', line_id, file_name, doc FROM receipt_docs
)
