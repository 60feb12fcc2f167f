-- Baskets are compared whole here, where the job compares their fingerprints.
WITH baskets AS (
    SELECT
        receipt_id,
        list_sort(list(json_array(barcode, description, final_price, quantity_purchased)::VARCHAR))
            AS basket
    FROM receipt_items
    GROUP BY ALL
)
SELECT
    min(receipt_id) AS first_receipt_id,
    purchase_date,
    total_spent,
    count(DISTINCT receipt_id) AS n_receipts,
    count(DISTINCT user_id) AS n_users,
    len(basket) AS n_items
FROM receipts
JOIN baskets USING (receipt_id)
WHERE purchase_date IS NOT NULL AND total_spent IS NOT NULL
GROUP BY purchase_date, total_spent, basket
HAVING n_receipts >= 2
