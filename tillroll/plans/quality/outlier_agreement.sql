SELECT count_outlier, spend_outlier, rewards_receipt_status, count(*) AS n_receipts
FROM receipt_extremes
WHERE count_outlier OR spend_outlier
GROUP BY ALL
