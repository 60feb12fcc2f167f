SELECT
    CASE
        WHEN date_scanned IS NULL OR purchase_date IS NULL THEN 'undated'
        WHEN date_scanned > purchase_date + 14 THEN 'later'
        WHEN date_scanned > purchase_date THEN 'within_two_weeks'
        WHEN date_scanned = purchase_date THEN 'same_day'
        ELSE 'before_purchase'
    END AS delay,
    count(*) AS n_receipts,
    count(*) FILTER (rewards_receipt_status IN ('REJECTED', 'FLAGGED')) AS n_refused
FROM receipts
GROUP BY ALL
