SELECT * EXCLUDE (count_outlier, spend_outlier)
FROM receipt_extremes
WHERE count_outlier
ORDER BY purchased_item_count DESC
