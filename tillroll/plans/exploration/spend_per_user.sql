-- The number and spend of each user id's receipts rows.
SELECT user_id, count(*) AS n_receipts, sum(total_spent)::DECIMAL(28, 2) AS total_spend
FROM receipts
WHERE user_id IS NOT NULL
GROUP BY ALL
