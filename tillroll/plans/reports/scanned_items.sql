-- Each item with each scan of its receipt, and the month of the latest scan of all.
SELECT
    receipt_items.*,
    date_scanned,
    date_trunc('month', date_scanned)::DATE AS scan_month,
    latest_month
FROM receipt_items
JOIN (
    SELECT *, date_trunc('month', max(date_scanned) OVER ())::DATE AS latest_month FROM receipts
) USING (receipt_id)
