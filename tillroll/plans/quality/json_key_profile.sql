WITH objects (source, body) AS (
    SELECT export_name, document FROM export_lines
    UNION ALL SELECT 'receipt_items', item FROM item_elements WHERE json_type(item) = 'OBJECT'
),
loaded (source, loaded_keys) AS (
    VALUES
        ('users', ['_id', 'active', 'createdDate', 'lastLogin', 'role', 'signUpSource', 'state']),
        ('brands', [
            '_id', 'barcode', 'brandCode', 'category', 'categoryCode', 'cpg', 'name', 'topBrand'
        ]),
        ('receipts', [
            '_id', 'bonusPointsEarned', 'bonusPointsEarnedReason', 'createDate', 'dateScanned',
            'finishedDate', 'modifyDate', 'pointsAwardedDate', 'pointsEarned', 'purchaseDate',
            'purchasedItemCount', 'rewardsReceiptItemList', 'rewardsReceiptStatus', 'totalSpent',
            'userId'
        ]),
        ('receipt_items', [
            'barcode', 'description', 'finalPrice', 'itemPrice', 'needsReview', 'partnerItemId',
            'preventTargetGapPoints', 'quantityPurchased', 'userFlaggedBarcode',
            'userFlaggedNewItem', 'userFlaggedPrice', 'userFlaggedQuantity'
        ])
)
SELECT
    source,
    member.key AS json_key,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(member.type)
        ELSE 'number'
    END AS json_type,
    count(*) AS n_values,
    list_contains(loaded_keys, member.key) AS is_loaded
FROM objects
JOIN loaded USING (source)
JOIN LATERAL json_each(body) AS member ON true
GROUP BY ALL
