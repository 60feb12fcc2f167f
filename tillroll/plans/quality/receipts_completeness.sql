SELECT
    count(*) AS total_rows,
    count(DISTINCT receipt_id) AS num_receipts,
    count(*) FILTER (processed AND purchased_item_count IS NULL) AS missing_count,
    count(*) FILTER (processed IS NULL) AS missing_status,
    count(*) FILTER (processed AND total_spent IS NULL) AS missing_total_spent
FROM (SELECT *, rewards_receipt_status NOT IN ('SUBMITTED', 'PENDING') AS processed FROM receipts)
