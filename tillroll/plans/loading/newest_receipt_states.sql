-- The newest document of each receipt id.
SELECT *
FROM typed_receipts
WHERE receipt_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY receipt_id ORDER BY modified_ms DESC, line_id DESC)
