SELECT
    table_name,
    CASE regexp_full_match(barcode, '[0-9]+')
        WHEN true THEN 'numeric'
        WHEN false THEN 'non_numeric'
        ELSE 'missing'
    END AS format,
    count(*) AS n_rows,
    count(DISTINCT barcode) AS n_values
FROM (
    SELECT 'brands' AS table_name, barcode FROM brands
    UNION ALL SELECT 'receipt_items', barcode FROM receipt_items
)
GROUP BY ALL
