SELECT
    * EXCLUDE (line_id),
    CASE
        WHEN line_id IS NULL THEN 'kept'
        WHEN user_id IN (SELECT user_id FROM users) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (SELECT * FROM users UNION ALL BY NAME SELECT * FROM typed_users)
WHERE user_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY last_login DESC, line_id DESC, active DESC, created_date DESC, role DESC,
        sign_up_source DESC, state DESC
)
