WITH statuses AS (
    SELECT DISTINCT ON (receipt_id) receipt_id, rewards_receipt_status
    FROM receipts
    ORDER BY modify_date DESC, rewards_receipt_status DESC
)
SELECT
    rewards_receipt_status,
    category,
    count(*) AS n_items,
    sum(final_price)::DECIMAL(28, 2) AS total_spend
FROM receipt_items
JOIN statuses USING (receipt_id)
LEFT JOIN brand_labels USING (barcode)
GROUP BY ALL
