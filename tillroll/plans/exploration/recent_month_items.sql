SELECT receipt_id, barcode, description, final_price, date_scanned
FROM receipt_items
JOIN (
    SELECT DISTINCT receipt_id, date_scanned
    FROM receipts
    QUALIFY date_diff('month', date_scanned, max(date_scanned) OVER ()) = 0
) USING (receipt_id)
