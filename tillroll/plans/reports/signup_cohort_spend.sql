WITH members AS (
    SELECT
        user_id,
        date_trunc('month', min(created_date))::DATE AS signup_month,
        count(*) OVER (PARTITION BY signup_month) AS cohort_users
    FROM users
    WHERE user_id IS NOT NULL AND created_date IS NOT NULL
    GROUP BY user_id
),
latest AS (
    SELECT *
    FROM receipts
    WHERE receipt_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY receipt_id
        ORDER BY modify_date DESC, date_scanned DESC, total_spent DESC, user_id DESC
    )
)
SELECT
    signup_month,
    date_trunc('month', date_scanned)::DATE AS scan_month,
    cohort_users,
    count(DISTINCT user_id) AS scanning_users,
    count(*) AS n_receipts,
    sum(total_spent)::DECIMAL(28, 2) AS total_spend
FROM latest
JOIN members USING (user_id)
WHERE date_scanned IS NOT NULL
GROUP BY ALL
