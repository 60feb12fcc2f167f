WITH touched AS (
    SELECT user_id, points_earned, unnest([
        if(unrecognized_item, 'unrecognized_item', NULL),
        if(spend_mismatch OR count_mismatch, 'totals_mismatch', NULL),
        if(unknown_user, 'unknown_user', NULL),
        if(shared_barcode, 'shared_barcode', NULL)
    ]) AS found
    FROM receipt_findings
),
causes (cause) AS (
    VALUES ('unrecognized_item'), ('totals_mismatch'), ('unknown_user'), ('shared_barcode')
)
SELECT
    cause,
    count(found) AS n_receipts,
    count(DISTINCT user_id) AS n_users,
    coalesce(sum(points_earned), 0)::DECIMAL(28, 2) AS points,
    count(found) / nullif((SELECT count(*) FROM receipts), 0) AS share
FROM causes
LEFT JOIN touched ON found = cause
GROUP BY cause
