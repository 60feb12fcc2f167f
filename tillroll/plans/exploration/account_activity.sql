SELECT user_id, role, n_receipts, total_spend FROM users JOIN spend_per_user USING (user_id)
