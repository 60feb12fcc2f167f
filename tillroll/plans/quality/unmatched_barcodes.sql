SELECT DISTINCT barcode FROM receipt_items ANTI JOIN brands USING (barcode)
