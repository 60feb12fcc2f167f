SELECT receipt_id, user_id, rewards_receipt_status, total_spent, points_earned
FROM receipts
ORDER BY points_earned DESC, receipt_id
