SELECT receipt_id, count(*) AS cnt FROM receipts GROUP BY ALL HAVING cnt >= 2
