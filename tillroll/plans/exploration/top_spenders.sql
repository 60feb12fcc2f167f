SELECT * FROM spend_per_user ORDER BY total_spend DESC, user_id LIMIT 10
