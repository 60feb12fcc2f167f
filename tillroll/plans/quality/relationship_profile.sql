WITH parents (link, id, n_parents) AS (
    SELECT 'users_receipts', user_id, count(*) FROM users GROUP BY ALL
    UNION ALL SELECT 'receipts_items', receipt_id, count(*) FROM receipts GROUP BY ALL
    UNION ALL SELECT 'brands_items', barcode, count(*) FROM brands GROUP BY ALL
),
children (link, id, n_children) AS (
    SELECT 'users_receipts', user_id, count(*) FROM receipts GROUP BY ALL
    UNION ALL SELECT 'receipts_items', receipt_id, count(*) FROM receipt_items GROUP BY ALL
    UNION ALL SELECT 'brands_items', barcode, count(*) FROM receipt_items GROUP BY ALL
),
families AS (
    SELECT * FROM (SELECT * FROM parents WHERE id IS NOT NULL) FULL JOIN children USING (link, id)
)
SELECT
    link,
    count(n_parents) AS parent_keys,
    count(*) FILTER (n_parents > 1) AS repeated_parent_keys,
    count(n_parents) FILTER (n_children IS NULL) AS childless_parent_keys,
    coalesce(sum(n_children), 0)::BIGINT AS child_rows,
    coalesce(sum(n_children) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
    coalesce(sum(n_children) FILTER (id IS NOT NULL AND n_parents IS NULL), 0)::BIGINT
        AS orphan_rows,
    coalesce(max(n_children) FILTER (n_parents IS NOT NULL), 0) AS max_children
FROM (VALUES ('users_receipts'), ('receipts_items'), ('brands_items')) AS links (link)
LEFT JOIN families USING (link)
GROUP BY link
