SELECT barcode, description, name AS brand_name, category, receipts_scanned
FROM (
    SELECT barcode, max(description) AS description, count(DISTINCT receipt_id) AS receipts_scanned
    FROM scanned_items
    WHERE date_scanned BETWEEN latest_month - INTERVAL 1 MONTH AND latest_month
    GROUP BY ALL
)
LEFT JOIN brand_labels USING (barcode)
ORDER BY receipts_scanned DESC, barcode
LIMIT 7
