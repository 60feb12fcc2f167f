-- The mean is rounded in whole cents, because avg would go through a double.
SELECT
    rewards_receipt_status,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS average_spend
FROM (
    SELECT
        rewards_receipt_status,
        (sum(total_spent) * 100)::HUGEINT AS cents,
        count(total_spent) AS n
    FROM receipts
    GROUP BY ALL
    HAVING rewards_receipt_status IN ('FINISHED', 'REJECTED')
)
