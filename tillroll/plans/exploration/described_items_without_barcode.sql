SELECT * FROM receipt_items WHERE description IS NOT NULL AND barcode IS NULL
