SELECT brand_id, name, category, description, transaction_count
FROM (
    SELECT barcode, max(description) AS description, count(DISTINCT receipt_id) AS transaction_count
    FROM receipt_items
    SEMI JOIN new_user_receipts USING (receipt_id)
    GROUP BY ALL
)
LEFT JOIN brand_labels USING (barcode)
ORDER BY transaction_count DESC, barcode
LIMIT 5
