SELECT receipt_id, total_spent, item_spend AS all_spent FROM receipt_findings WHERE spend_mismatch
