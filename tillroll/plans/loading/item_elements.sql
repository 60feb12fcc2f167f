-- Each element of each receipt document's item list, numbered from 1.
SELECT line_id, receipt_id, generate_subscripts(items, 1)::INTEGER AS item_no, unnest(items) AS item
FROM (
    SELECT
        line_id,
        document ->> '$._id."$oid"' AS receipt_id,
        json_extract(document, '$.rewardsReceiptItemList[*]') AS items
    FROM export_lines
    WHERE export_name = 'receipts'
)
