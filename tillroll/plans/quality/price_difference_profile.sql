SELECT
    CASE
        WHEN final_price IS NULL AND item_price IS NULL THEN 'both_missing'
        WHEN final_price IS NULL THEN 'final_missing'
        WHEN item_price IS NULL THEN 'item_missing'
        WHEN final_price < item_price THEN 'final_lower'
        WHEN final_price > item_price THEN 'final_higher'
        ELSE 'equal'
    END AS relation,
    count(*) AS n_items,
    sum(final_price - item_price)::DECIMAL(28, 2) AS total_difference,
    max(abs(final_price - item_price))::DECIMAL(28, 2) AS max_difference
FROM receipt_items
GROUP BY ALL
