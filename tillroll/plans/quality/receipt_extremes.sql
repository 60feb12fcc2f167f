-- Each receipts row, and whether its item count and its spend lie above the 99th percentile.
-- A value is above the interpolated percentile exactly when its first position is.
SELECT
    *,
    purchased_item_count IS NOT NULL
        AND 100 * (rank() OVER (ORDER BY purchased_item_count) - 1)
            > 99 * (count(purchased_item_count) OVER () - 1) AS count_outlier,
    total_spent IS NOT NULL
        AND 100 * (rank() OVER (ORDER BY total_spent) - 1)
            > 99 * (count(total_spent) OVER () - 1) AS spend_outlier
FROM receipts
