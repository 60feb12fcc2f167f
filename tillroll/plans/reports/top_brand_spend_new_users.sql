SELECT brand_id, name AS brand_name, description, joined_spend AS total_spend
FROM (SELECT * FROM new_user_spend_inflation ORDER BY joined_spend DESC, barcode LIMIT 1) AS winner
LEFT JOIN brand_labels USING (barcode)
JOIN (
    SELECT barcode, max(description) AS description
    FROM receipt_items
    SEMI JOIN new_user_receipts USING (receipt_id)
    GROUP BY ALL
) AS described ON described.barcode IS NOT DISTINCT FROM winner.barcode
