SELECT * EXCLUDE (line_id, modified_ms) FROM typed_receipts
