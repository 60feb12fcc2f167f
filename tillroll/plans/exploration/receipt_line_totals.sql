SELECT
    receipt_id,
    sum(final_price)::DECIMAL(28, 2) AS item_spend,
    sum(quantity_purchased)::BIGINT AS item_count
FROM receipt_items
GROUP BY ALL
