SELECT
    'total_spent' AS measure,
    count(total_spent) AS n_values,
    quantile_cont(total_spent::DOUBLE, 0.99) AS threshold
FROM receipts
UNION ALL
SELECT
    'purchased_item_count',
    count(purchased_item_count),
    quantile_cont(purchased_item_count, 0.99)
FROM receipts
