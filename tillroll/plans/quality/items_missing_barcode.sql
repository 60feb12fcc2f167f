SELECT count(*) - count(barcode) AS missing_barcode FROM receipt_items
