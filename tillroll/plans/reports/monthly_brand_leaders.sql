WITH ranked AS (
    SELECT
        date_trunc('month', date_scanned)::DATE AS scan_month,
        resolved_brand AS brand,
        count(DISTINCT receipt_id) AS receipts_scanned,
        row_number() OVER (PARTITION BY scan_month ORDER BY receipts_scanned DESC, brand)
            AS brand_rank
    FROM brand_from_description
    JOIN receipts USING (receipt_id)
    WHERE resolved_brand IS NOT NULL AND date_scanned IS NOT NULL
    GROUP BY scan_month, brand
)
SELECT leader.*, previous.brand_rank AS previous_rank
FROM ranked AS leader
LEFT JOIN ranked AS previous
    ON previous.brand = leader.brand AND previous.scan_month = leader.scan_month - INTERVAL 1 MONTH
WHERE leader.brand_rank <= 5
