SELECT * FROM users
UNION ALL
SELECT * FROM normalize_users
