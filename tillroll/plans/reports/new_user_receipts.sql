SELECT receipt_id, user_id FROM receipts JOIN recent_signups USING (user_id)
