-- The users rows created within six months of the newest sign-up.
SELECT * FROM users QUALIFY created_date >= max(created_date) OVER () - INTERVAL 6 MONTH
