SELECT * FROM receipt_items
