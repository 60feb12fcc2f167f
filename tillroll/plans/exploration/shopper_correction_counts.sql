SELECT
    count(*) AS n_items,
    count(*) FILTER (user_flagged_barcode <> barcode) AS changed_barcode,
    count(*) FILTER (user_flagged_price <> final_price) AS changed_price,
    count(*) FILTER (user_flagged_quantity <> quantity_purchased) AS changed_quantity
FROM receipt_items
