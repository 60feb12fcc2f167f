SELECT * FROM receipt_items ANTI JOIN brands USING (barcode) WHERE barcode IS NOT NULL
