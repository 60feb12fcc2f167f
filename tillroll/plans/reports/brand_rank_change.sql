WITH ranked AS (
    SELECT
        date_diff('month', scan_month, latest_month) AS months_ago,
        barcode,
        count(DISTINCT receipt_id) AS n,
        row_number() OVER (PARTITION BY months_ago ORDER BY n DESC, barcode) AS place
    FROM scanned_items
    GROUP BY months_ago, barcode
)
SELECT
    recent.barcode,
    recent.n AS recent_receipts,
    recent.place AS recent_rank,
    previous.n AS previous_receipts,
    previous.place AS previous_rank,
    previous.place - recent.place AS rank_change
FROM ranked AS recent
LEFT JOIN ranked AS previous
    ON previous.months_ago = 1 AND previous.barcode IS NOT DISTINCT FROM recent.barcode
WHERE recent.months_ago = 0 AND recent.place <= 5
