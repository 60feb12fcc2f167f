WITH once AS (
    SELECT barcode, count(*) AS n_items, sum(final_price)::DECIMAL(28, 2) AS true_spend
    FROM receipt_items
    SEMI JOIN new_user_receipts USING (receipt_id)
    GROUP BY ALL
),
multiplied AS (
    SELECT barcode, sum(final_price)::DECIMAL(28, 2) AS joined_spend
    FROM receipt_items
    JOIN new_user_receipts USING (receipt_id)
    LEFT JOIN brands USING (barcode)
    GROUP BY ALL
)
SELECT once.*, joined_spend
FROM once
JOIN multiplied ON once.barcode IS NOT DISTINCT FROM multiplied.barcode
