WITH purchases AS (
    SELECT receipt_id, user_id, date_scanned, barcode, final_price,
        (SELECT date_trunc('month', max(date_scanned)) FROM typed_receipts) AS latest_month
    FROM typed_items
    JOIN typed_receipts USING (receipt_id)
),
new_purchases AS (
    SELECT purchases.*
    FROM purchases
    JOIN typed_users USING (user_id)
    WHERE created_date >= (SELECT max(created_date) - INTERVAL 6 MONTH FROM typed_users)
),
decided AS (
    SELECT rewards_receipt_status AS status, sum(purchased_item_count) AS n_items,
        (sum(total_spent) * 100)::HUGEINT AS cents, count(total_spent) AS n
    FROM typed_receipts
    WHERE status IN ('FINISHED', 'REJECTED')
    GROUP BY ALL
),
answers (question, subject, measure) AS (
    (
        SELECT 1, barcode, count(DISTINCT receipt_id)::DECIMAL(28, 2) AS n FROM purchases
        WHERE date_scanned >= latest_month
        GROUP BY barcode ORDER BY n DESC, barcode LIMIT 5
    ) UNION ALL (
        SELECT 2, barcode, count(DISTINCT receipt_id) AS n FROM purchases
        WHERE date_scanned BETWEEN latest_month - INTERVAL 1 MONTH AND latest_month
        GROUP BY barcode ORDER BY n DESC, barcode LIMIT 7
    ) UNION ALL (
        SELECT 3, status, (sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01
        FROM decided
    ) UNION ALL (
        SELECT 4, status, n_items::BIGINT FROM decided
    ) UNION ALL (
        SELECT 5, barcode, sum(final_price) AS spend
        FROM new_purchases LEFT JOIN typed_brands USING (barcode)
        GROUP BY barcode ORDER BY spend DESC, barcode LIMIT 1
    ) UNION ALL (
        SELECT 6, barcode, count(DISTINCT receipt_id) AS n FROM new_purchases
        GROUP BY barcode ORDER BY n DESC, barcode LIMIT 5
    )
)
SELECT question, subject, measure::DECIMAL(28, 2) AS measure FROM answers
