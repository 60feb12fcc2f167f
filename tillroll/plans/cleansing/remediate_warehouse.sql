WITH sums AS (
    SELECT receipt_id, sum(final_price) AS spend, sum(quantity_purchased) AS quantity
    FROM receipt_items
    GROUP BY ALL
),
newest AS (
    SELECT * FROM receipts
    WHERE receipt_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY receipt_id
        ORDER BY modify_date DESC, total_spent DESC, purchased_item_count DESC, user_id DESC
    )
),
staying AS (
    SELECT receipt_id
    FROM newest
    SEMI JOIN users USING (user_id)
    LEFT JOIN sums USING (receipt_id)
    WHERE (total_spent <> spend OR purchased_item_count <> quantity) IS NOT TRUE
),
added AS (
    SELECT DISTINCT barcode
    FROM cleaned_items
    ANTI JOIN brands USING (barcode)
    SEMI JOIN brand_dictionary ON starts_with(
        cleaned || ' ', trim(regexp_replace(lower(brand_name), '[\s\v]+', ' ', 'g'), ' ') || ' '
    )
    WHERE is_real
),
counts (table_name, n_before, n_merged, n_staying, n_added) AS (
    SELECT 'users', count(*), count(user_id) - count(DISTINCT user_id), count(DISTINCT user_id), 0
    FROM users
    UNION ALL
    SELECT 'brands', count(*), count(barcode) - count(DISTINCT barcode), count(DISTINCT barcode),
        (SELECT count(*) FROM added)
    FROM brands
    UNION ALL
    SELECT 'receipts', count(*), count(receipt_id) - count(DISTINCT receipt_id),
        (SELECT count(*) FROM staying), 0
    FROM receipts
    UNION ALL
    SELECT 'receipt_items', count(*), 0, count(staying.receipt_id), 0
    FROM receipt_items LEFT JOIN staying ON staying.receipt_id = receipt_items.receipt_id
)
SELECT
    table_name, n_before, n_merged, n_before - n_merged - n_staying AS n_held, n_added,
    n_staying + n_added AS n_after
FROM counts
