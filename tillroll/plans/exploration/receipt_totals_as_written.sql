-- A bare number is put in quotes first, because parsing it would lose how it was written.
SELECT
    line_id,
    total_spent,
    purchased_item_count,
    quoted ->> '$.totalSpent' AS total_spent_as_written,
    quoted ->> '$.purchasedItemCount' AS purchased_item_count_as_written
FROM typed_receipts
JOIN (
    SELECT line_id, regexp_replace(
        document, '("(?:totalSpent|purchasedItemCount)"\s*:\s*)(-?[0-9][^\s,}]*)', '\1"\2"', 'g'
    ) AS quoted
    FROM export_lines
    WHERE export_name = 'receipts'
) USING (line_id)
