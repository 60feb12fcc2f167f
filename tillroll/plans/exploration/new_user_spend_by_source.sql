WITH accounts AS (
    SELECT user_id, max(sign_up_source) AS sign_up_source FROM recent_signups GROUP BY ALL
)
SELECT
    sign_up_source,
    count(user_id) AS n_accounts,
    coalesce(sum(n_receipts), 0)::BIGINT AS n_receipts,
    sum(total_spend)::DECIMAL(28, 2) AS total_spend
FROM accounts
LEFT JOIN spend_per_user USING (user_id)
GROUP BY ALL
