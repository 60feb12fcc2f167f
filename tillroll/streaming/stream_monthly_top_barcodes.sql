SELECT
    scan_month,
    row_number() OVER (PARTITION BY scan_month ORDER BY receipts_scanned DESC, barcode)
        AS barcode_rank,
    barcode,
    name AS brand_name,
    receipts_scanned
FROM (
    SELECT
        date_trunc('month', date_scanned)::DATE AS scan_month,
        barcode,
        count(DISTINCT receipt_id) AS receipts_scanned
    FROM typed_items
    JOIN typed_receipts USING (line_id, receipt_id)
    WHERE date_scanned IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN brand_labels USING (barcode)
QUALIFY barcode_rank <= 5
