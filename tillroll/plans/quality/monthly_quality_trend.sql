WITH months AS (
    SELECT
        date_trunc('month', date_scanned)::DATE AS scan_month,
        count(*) AS n_total,
        count(*) FILTER (unknown_user) AS unknown_user,
        count(*) FILTER (missing_barcode) AS missing_barcode,
        count(*) FILTER (spend_mismatch) AS spend_mismatch,
        count(*) FILTER (count_mismatch) AS count_mismatch
    FROM receipt_findings
    WHERE date_scanned IS NOT NULL
    GROUP BY scan_month
),
rates AS (
    SELECT scan_month, check_name, n_failed, n_total, n_failed / n_total AS rate
    FROM months
    UNPIVOT (
        n_failed FOR check_name IN (unknown_user, missing_barcode, spend_mismatch, count_mismatch)
    )
)
SELECT this.*, previous.rate AS previous_rate
FROM rates AS this
LEFT JOIN rates AS previous
    ON previous.check_name = this.check_name
    AND previous.scan_month = this.scan_month - INTERVAL 1 MONTH
