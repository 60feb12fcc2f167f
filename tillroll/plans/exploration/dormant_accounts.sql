SELECT user_id, max(last_login) AS last_login
FROM users
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING max(last_login) < (SELECT max(last_login) - INTERVAL 6 MONTH FROM users)
