WITH objects (table_name, line_id, item_no, body) AS (
    SELECT export_name, line_id, 0, document FROM export_lines
    UNION ALL SELECT 'receipt_items', line_id, item_no, item FROM item_elements
),
typed_columns (table_name, column_name, path, kind) AS (
    VALUES
        ('users', 'active', 'active', 'flag'),
        ('users', 'created_date', 'createdDate."$date"', 'epoch'),
        ('users', 'last_login', 'lastLogin."$date"', 'epoch'),
        ('brands', 'top_brand', 'topBrand', 'flag'),
        ('receipts', 'bonus_points_earned', 'bonusPointsEarned', 'money'),
        ('receipts', 'create_date', 'createDate."$date"', 'epoch'),
        ('receipts', 'date_scanned', 'dateScanned."$date"', 'epoch'),
        ('receipts', 'finished_date', 'finishedDate."$date"', 'epoch'),
        ('receipts', 'modify_date', 'modifyDate."$date"', 'epoch'),
        ('receipts', 'points_awarded_date', 'pointsAwardedDate."$date"', 'epoch'),
        ('receipts', 'points_earned', 'pointsEarned', 'money'),
        ('receipts', 'purchase_date', 'purchaseDate."$date"', 'epoch'),
        ('receipts', 'purchased_item_count', 'purchasedItemCount', 'count'),
        ('receipts', 'total_spent', 'totalSpent', 'money'),
        ('receipt_items', 'final_price', 'finalPrice', 'money'),
        ('receipt_items', 'item_price', 'itemPrice', 'money'),
        ('receipt_items', 'needs_review', 'needsReview', 'flag'),
        ('receipt_items', 'prevent_target_gap_points', 'preventTargetGapPoints', 'flag'),
        ('receipt_items', 'quantity_purchased', 'quantityPurchased', 'count'),
        ('receipt_items', 'user_flagged_new_item', 'userFlaggedNewItem', 'flag'),
        ('receipt_items', 'user_flagged_price', 'userFlaggedPrice', 'money'),
        ('receipt_items', 'user_flagged_quantity', 'userFlaggedQuantity', 'count')
),
found AS (
    SELECT *, json_extract_string(body, '$.' || path) AS raw
    FROM objects
    JOIN typed_columns USING (table_name)
)
SELECT table_name, line_id, item_no, column_name
FROM found
WHERE raw IS NOT NULL
    AND CASE kind
        WHEN 'flag' THEN raw IN ('true', 'false')
        WHEN 'money' THEN try_cast(raw AS DECIMAL(18, 2)) IS NOT NULL
        WHEN 'count' THEN try_cast(raw AS BIGINT) IS NOT NULL
        WHEN 'epoch' THEN try_cast(raw AS BIGINT)
            BETWEEN epoch_ms(TIMESTAMP '0001-01-01') AND epoch_ms(TIMESTAMP '10000-01-01') - 1
    END IS NOT TRUE
