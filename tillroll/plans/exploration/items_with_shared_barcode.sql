SELECT receipt_id, barcode, description, final_price
FROM receipt_items
SEMI JOIN duplicate_barcodes USING (barcode)
