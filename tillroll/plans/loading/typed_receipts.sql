-- The receipt documents, typed, with their line and the time of their last change.
SELECT
    document ->> '$._id."$oid"' AS receipt_id,
    try_cast(document ->> '$.bonusPointsEarned' AS DECIMAL(18, 2)) AS bonus_points_earned,
    document ->> '$.bonusPointsEarnedReason' AS bonus_points_reason,
    epoch_ms(try_cast(document ->> '$.createDate."$date"' AS BIGINT))::DATE AS create_date,
    epoch_ms(try_cast(document ->> '$.dateScanned."$date"' AS BIGINT))::DATE AS date_scanned,
    epoch_ms(try_cast(document ->> '$.finishedDate."$date"' AS BIGINT))::DATE AS finished_date,
    epoch_ms(try_cast(document ->> '$.modifyDate."$date"' AS BIGINT))::DATE AS modify_date,
    epoch_ms(try_cast(document ->> '$.pointsAwardedDate."$date"' AS BIGINT))::DATE
        AS points_awarded_date,
    try_cast(document ->> '$.pointsEarned' AS DECIMAL(18, 2)) AS points_earned,
    epoch_ms(try_cast(document ->> '$.purchaseDate."$date"' AS BIGINT))::DATE AS purchase_date,
    try_cast(document ->> '$.purchasedItemCount' AS BIGINT) AS purchased_item_count,
    document ->> '$.rewardsReceiptStatus' AS rewards_receipt_status,
    try_cast(document ->> '$.totalSpent' AS DECIMAL(18, 2)) AS total_spent,
    document ->> '$.userId' AS user_id,
    try_cast(document ->> '$.modifyDate."$date"' AS BIGINT) AS modified_ms,
    line_id
FROM export_lines
WHERE export_name = 'receipts' AND document IS NOT NULL
