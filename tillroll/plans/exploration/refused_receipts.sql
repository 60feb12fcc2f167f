SELECT * FROM receipts WHERE rewards_receipt_status IN ('REJECTED', 'FLAGGED')
