SELECT
    rewards_receipt_status,
    n_receipts,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS average_spend,
    total_num_purchased_items
FROM (
    SELECT
        rewards_receipt_status,
        count(*) AS n_receipts,
        (sum(total_spent) * 100)::HUGEINT AS cents,
        count(total_spent) AS n,
        sum(purchased_item_count)::BIGINT AS total_num_purchased_items
    FROM newest_receipt_states
    GROUP BY ALL
)
