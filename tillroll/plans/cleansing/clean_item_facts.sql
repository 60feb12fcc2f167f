WITH headers AS (
    SELECT DISTINCT ON (receipt_id) receipt_id, date_scanned, rewards_receipt_status, user_id
    FROM receipts
    ORDER BY modify_date DESC, date_scanned DESC, rewards_receipt_status DESC, user_id DESC
),
entries AS (
    SELECT DISTINCT ON (barcode) barcode, brand_id, name AS brand_name, category
    FROM brands
    ORDER BY brand_id, name, category
)
SELECT
    receipt_id, barcode, final_price, quantity_purchased, date_scanned, rewards_receipt_status,
    user_id, user_created, brand_id, brand_name, category
FROM receipt_items
LEFT JOIN headers USING (receipt_id)
LEFT JOIN (SELECT user_id, min(created_date) AS user_created FROM users GROUP BY ALL)
    USING (user_id)
LEFT JOIN entries USING (barcode)
