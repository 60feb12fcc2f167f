WITH majorities AS (
    SELECT cleaned, barcode AS majority
    FROM cleaned_items
    WHERE is_real
    GROUP BY cleaned, barcode
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY cleaned)
)
SELECT
    receipt_id,
    partner_item_id,
    barcode,
    description,
    if(is_flagged_real, user_flagged_barcode, majority) AS recovered_barcode,
    CASE
        WHEN is_flagged_real THEN 'shopper'
        WHEN majority IS NOT NULL THEN 'description'
        ELSE 'none'
    END AS recovered_from
FROM cleaned_items
LEFT JOIN majorities USING (cleaned)
WHERE NOT is_real
