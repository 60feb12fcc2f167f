SELECT
    date_trunc('month', date_scanned)::DATE AS scan_month,
    count(*) FILTER (rewards_receipt_status NOT IN ('SUBMITTED', 'PENDING')) AS n_processed,
    count(*) FILTER (rewards_receipt_status NOT IN ('SUBMITTED', 'PENDING', 'FINISHED'))
        AS n_not_accepted,
    (n_processed - n_not_accepted) / nullif(n_processed, 0) AS acceptance_rate
FROM receipts
GROUP BY scan_month
