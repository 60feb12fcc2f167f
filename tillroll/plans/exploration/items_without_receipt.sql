SELECT * FROM receipt_items ANTI JOIN receipts USING (receipt_id)
