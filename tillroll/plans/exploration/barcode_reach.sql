SELECT
    barcode,
    count(DISTINCT receipt_id) AS n_receipts,
    count(DISTINCT description) AS n_descriptions
FROM receipt_items
GROUP BY ALL
