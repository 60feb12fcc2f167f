-- The line items of the receipt documents, typed, with their line.
SELECT
    receipt_id,
    item ->> '$.barcode' AS barcode,
    item ->> '$.description' AS description,
    try_cast(item ->> '$.finalPrice' AS DECIMAL(18, 2)) AS final_price,
    try_cast(item ->> '$.itemPrice' AS DECIMAL(18, 2)) AS item_price,
    MAP {'true': true, 'false': false}[item ->> '$.needsReview'] AS needs_review,
    item ->> '$.partnerItemId' AS partner_item_id,
    MAP {'true': true, 'false': false}[item ->> '$.preventTargetGapPoints']
        AS prevent_target_gap_points,
    try_cast(item ->> '$.quantityPurchased' AS BIGINT) AS quantity_purchased,
    item ->> '$.userFlaggedBarcode' AS user_flagged_barcode,
    MAP {'true': true, 'false': false}[item ->> '$.userFlaggedNewItem'] AS user_flagged_new_item,
    try_cast(item ->> '$.userFlaggedPrice' AS DECIMAL(18, 2)) AS user_flagged_price,
    try_cast(item ->> '$.userFlaggedQuantity' AS BIGINT) AS user_flagged_quantity,
    line_id
FROM item_elements
