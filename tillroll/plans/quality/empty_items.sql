SELECT *
FROM receipt_items
WHERE coalesce(barcode, description) IS NULL AND coalesce(final_price, item_price) IS NULL
