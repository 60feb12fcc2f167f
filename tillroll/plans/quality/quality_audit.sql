WITH counts (table_name, n_total, failures) AS (
    SELECT 'users', count(*), MAP {
        'missing_sign_up_source': count(*) - count(sign_up_source),
        'duplicate_user_id': count(user_id) - count(DISTINCT user_id)
    } FROM users
    UNION ALL SELECT 'brands', count(*), MAP {
        'missing_category_code': count(*) - count(category_code),
        'duplicate_barcode': count(barcode) - count(DISTINCT barcode)
    } FROM brands
    UNION ALL SELECT 'receipts', count(*), MAP {
        'duplicate_receipt_id': count(receipt_id) - count(DISTINCT receipt_id),
        'missing_status': count(*) - count(rewards_receipt_status),
        'missing_totals': count(*) FILTER (
            rewards_receipt_status NOT IN ('SUBMITTED', 'PENDING')
            AND (total_spent IS NULL OR purchased_item_count IS NULL)
        ),
        'unknown_user': count(*) FILTER (unknown_user),
        'spend_mismatch': count(*) FILTER (spend_mismatch),
        'count_mismatch': count(*) FILTER (count_mismatch)
    } FROM receipt_findings
    UNION ALL SELECT 'receipt_items', count(*), MAP {
        'missing_barcode': count(*) - count(barcode),
        'empty_item': (SELECT count(*) FROM empty_items),
        'unmatched_barcode': (SELECT count(*) FROM unmatched_items)
    } FROM receipt_items
)
SELECT
    failure.key AS check_name,
    table_name,
    failure.value AS n_failed,
    n_total,
    n_failed / nullif(n_total, 0) AS rate,
    (rate > 0.05) IS NOT TRUE AS passed
FROM (SELECT *, unnest(map_entries(failures)) AS failure FROM counts)
