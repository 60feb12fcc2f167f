SELECT *, 'stored' AS origin
FROM receipt_items
ANTI JOIN applying_receipt_states USING (receipt_id)
UNION ALL
SELECT * EXCLUDE (line_id), 'export'
FROM typed_items
SEMI JOIN applying_receipt_states USING (line_id)
