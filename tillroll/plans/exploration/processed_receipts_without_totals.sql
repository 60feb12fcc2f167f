SELECT *
FROM receipts
WHERE rewards_receipt_status NOT IN ('SUBMITTED', 'PENDING')
    AND (total_spent IS NULL OR purchased_item_count IS NULL)
