SELECT * RENAME (line_id AS first_line_id), count(*) OVER (PARTITION BY user_id) AS n_deliveries
FROM typed_users
ANTI JOIN users USING (user_id)
WHERE user_id IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY user_id)
