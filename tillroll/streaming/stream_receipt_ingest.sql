WITH items AS (
    SELECT line_id, count(*) AS n, sum(final_price) AS spend FROM typed_items GROUP BY ALL
)
SELECT
    file_name,
    count(*) AS n_lines,
    count(typed_receipts.line_id) AS n_receipts,
    coalesce(sum(n), 0)::BIGINT AS n_items,
    n_lines - n_receipts AS n_skipped,
    sum(total_spent)::DECIMAL(28, 2) AS header_spend,
    sum(spend)::DECIMAL(28, 2) AS item_spend
FROM receipt_docs
LEFT JOIN typed_receipts USING (line_id)
LEFT JOIN items USING (line_id)
GROUP BY file_name
