SELECT receipt_id, purchased_item_count, item_count AS total_counts
FROM receipt_findings
WHERE count_mismatch
