SELECT line_id, file_name, receipt_id, modified_ms
FROM typed_receipts
JOIN receipt_docs USING (line_id)
