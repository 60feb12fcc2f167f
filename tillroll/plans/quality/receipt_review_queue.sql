SELECT
    receipt_id, user_id, total_spent, item_spend, purchased_item_count, item_count,
    spend_mismatch, count_mismatch, unknown_user
FROM receipt_findings
WHERE spend_mismatch OR count_mismatch OR unknown_user
