SELECT * FROM receipts QUALIFY date_diff('month', date_scanned, max(date_scanned) OVER ()) = 1
