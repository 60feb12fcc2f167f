SELECT *
FROM users
WHERE user_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY last_login DESC, active DESC, created_date DESC, role DESC, sign_up_source DESC,
        state DESC
)
