SELECT
    receipt_id,
    barcode,
    item_price AS listed,
    final_price AS paid,
    (item_price - final_price)::DECIMAL(19, 2) AS discount
FROM receipt_items
