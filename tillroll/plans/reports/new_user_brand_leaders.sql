SELECT
    resolved_brand AS brand,
    sum(final_price)::DECIMAL(28, 2) AS total_spend,
    count(DISTINCT receipt_id) AS transaction_count
FROM brand_from_description
SEMI JOIN new_user_receipts USING (receipt_id)
WHERE resolved_brand IS NOT NULL
GROUP BY ALL
ORDER BY total_spend DESC, brand
LIMIT 5
