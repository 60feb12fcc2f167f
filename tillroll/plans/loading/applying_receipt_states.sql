-- The newest documents that no stored row is later than.
SELECT *
FROM newest_receipt_states AS newest
WHERE NOT EXISTS (
    SELECT 1
    FROM receipts
    WHERE receipts.receipt_id = newest.receipt_id
        AND receipts.modify_date > coalesce(newest.modify_date, '-infinity')
)
