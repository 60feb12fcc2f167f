SELECT
    date_trunc('month', date_scanned)::DATE AS scan_month,
    count(*) AS n_receipts,
    sum(total_spent)::DECIMAL(28, 2) AS total_spend,
    max(date_scanned) AS last_scan
FROM receipts
GROUP BY ALL
