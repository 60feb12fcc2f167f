SELECT rewards_receipt_status, sum(purchased_item_count)::BIGINT AS total_num_purchased_items
FROM receipts
GROUP BY ALL
HAVING rewards_receipt_status IN ('FINISHED', 'REJECTED')
