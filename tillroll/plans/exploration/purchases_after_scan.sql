SELECT * FROM receipts WHERE date_scanned < purchase_date
