WITH days AS (
    SELECT
        date_scanned,
        count(*) AS n_total,
        count(*) - count(user_id) AS missing_user,
        count(user_id) FILTER ((user_id IN (SELECT user_id FROM users)) IS NOT TRUE)
            AS unknown_user,
        count(receipt_id) - count(DISTINCT (receipt_id, modified_ms, rewards_receipt_status))
            FILTER (receipt_id IS NOT NULL) AS duplicate,
        count(*) FILTER (total_spent <> spend) AS spend_mismatch
    FROM typed_receipts
    LEFT JOIN (SELECT line_id, sum(final_price) AS spend FROM typed_items GROUP BY ALL)
        USING (line_id)
    WHERE date_scanned IS NOT NULL
    GROUP BY date_scanned
)
SELECT date_scanned, check_name, n_failed, n_total, n_failed / n_total AS rate, rate > 0.05 AS alert
FROM days
UNPIVOT (n_failed FOR check_name IN (missing_user, unknown_user, duplicate, spend_mismatch))
