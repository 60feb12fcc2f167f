SELECT
    barcode,
    count(*) AS n_items,
    count(DISTINCT receipt_id) AS n_receipts,
    count(*) FILTER (cleaned IS NULL) AS n_undescribed,
    count(*) FILTER (cleaned IN ('item not found', 'unknown product')) AS n_marked,
    (n_undescribed + n_marked) / n_items AS unnamed_share
FROM cleaned_items
WHERE barcode IS NOT NULL
GROUP BY barcode
HAVING unnamed_share > 0.5 AND n_receipts >= 5
