SELECT
    receipt_id,
    total_spent,
    item_spend AS all_spent,
    round(total_spent)::BIGINT AS whole_total,
    whole_sum,
    CASE
        WHEN spend_mismatch AND whole_total <> whole_sum THEN 'both'
        WHEN spend_mismatch THEN 'cents_only'
        WHEN whole_total <> whole_sum THEN 'rounding_only'
    END AS mismatch
FROM receipt_findings
WHERE mismatch IS NOT NULL
