SELECT DISTINCT user_id FROM receipts ANTI JOIN users USING (user_id)
