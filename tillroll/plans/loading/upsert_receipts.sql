SELECT *, 'kept' AS outcome
FROM receipts
ANTI JOIN applying_receipt_states USING (receipt_id)
UNION ALL
SELECT
    * EXCLUDE (line_id, modified_ms),
    if(receipt_id IN (SELECT receipt_id FROM receipts), 'updated', 'inserted')
FROM applying_receipt_states
