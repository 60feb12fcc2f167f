SELECT receipt_id, barcode, description, final_price, name AS brand_name
FROM receipt_items
LEFT JOIN (SELECT DISTINCT barcode, name FROM brands WHERE name IS NOT NULL) USING (barcode)
