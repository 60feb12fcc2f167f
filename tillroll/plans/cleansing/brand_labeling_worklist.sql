WITH unknown_items AS (
    SELECT *, count(cleaned) OVER (PARTITION BY barcode, cleaned) AS n_alike
    FROM cleaned_items
    ANTI JOIN brands USING (barcode)
    WHERE is_real
)
SELECT
    barcode,
    count(*) AS n_items,
    count(DISTINCT receipt_id) AS n_receipts,
    sum(final_price)::DECIMAL(28, 2) AS total_spend,
    first(cleaned ORDER BY n_alike DESC, cleaned) AS top_description,
    row_number() OVER (ORDER BY n_receipts DESC, barcode) AS priority
FROM unknown_items
GROUP BY barcode
