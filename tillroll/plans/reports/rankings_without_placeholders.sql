WITH dated AS (
    SELECT *, date_trunc('month', max(date_scanned) OVER ()) AS first_day FROM receipts
),
members AS (
    SELECT 'recent_month' AS ranking, receipt_id FROM dated WHERE date_scanned >= first_day
    UNION
    SELECT 'previous_month', receipt_id FROM dated
    WHERE date_scanned BETWEEN first_day - INTERVAL 1 MONTH AND first_day
    UNION
    SELECT 'new_users', receipt_id FROM new_user_receipts
),
counts AS (
    SELECT ranking, barcode, max(description) AS description,
        count(DISTINCT receipt_id) AS n_receipts
    FROM receipt_items JOIN members USING (receipt_id)
    WHERE (barcode IN ('4011', '1234')) IS NOT TRUE
    GROUP BY ALL
)
SELECT
    ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY n_receipts DESC, barcode) AS barcode_rank,
    barcode, description, name AS brand_name, n_receipts
FROM counts LEFT JOIN brand_labels USING (barcode)
QUALIFY barcode_rank <= 5
