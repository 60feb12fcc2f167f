-- Each receipts row with the sums of its lines and what is wrong with it.
WITH lines AS (
    SELECT
        receipt_id,
        count(*) AS n_lines,
        sum(final_price)::DECIMAL(28, 2) AS item_spend,
        sum(round(final_price))::BIGINT AS whole_sum,
        sum(quantity_purchased)::BIGINT AS item_count,
        bool_or(barcode IS NULL) AS missing_barcode,
        bool_or(n_owners IS NULL) AS unrecognized_item,
        bool_or(n_owners > 1) AS shared_barcode
    FROM receipt_items
    LEFT JOIN (SELECT barcode, count(DISTINCT brand_id) AS n_owners FROM brands GROUP BY ALL)
        USING (barcode)
    GROUP BY ALL
)
SELECT
    *,
    (total_spent <> item_spend) IS TRUE AS spend_mismatch,
    (purchased_item_count <> item_count) IS TRUE AS count_mismatch,
    (user_id IN (SELECT user_id FROM users)) IS NOT TRUE AS unknown_user
FROM receipts
LEFT JOIN lines USING (receipt_id)
