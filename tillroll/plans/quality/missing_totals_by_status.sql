SELECT
    rewards_receipt_status,
    count(*) AS n_receipts,
    count(*) FILTER (purchased_item_count IS NULL) AS missing_count,
    count(*) FILTER (total_spent IS NULL) AS missing_total_spent,
    count(*) FILTER (n_lines IS NULL) AS without_items
FROM receipt_findings
GROUP BY ALL
