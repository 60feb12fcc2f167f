SELECT * FROM receipts
