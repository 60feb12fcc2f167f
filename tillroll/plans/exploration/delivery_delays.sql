SELECT (staged_at::DATE - modify_date)::INTEGER AS days_late, count(*) AS n_documents
FROM typed_receipts
JOIN receipt_docs USING (line_id)
GROUP BY ALL
