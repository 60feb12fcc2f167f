SELECT * EXCLUDE (count_outlier, spend_outlier)
FROM receipt_extremes
WHERE spend_outlier
ORDER BY total_spent DESC
