SELECT user_id, max(date_scanned) AS last_scan, max(purchase_date) AS last_purchase
FROM receipts
GROUP BY ALL
