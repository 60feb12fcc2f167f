SELECT
    *,
    CASE
        WHEN barcode IS NULL THEN 'missing'
        WHEN barcode IN ('4011', '1234') THEN 'placeholder'
        WHEN barcode IN (SELECT barcode FROM brands) THEN 'catalogued'
        ELSE 'uncatalogued'
    END AS barcode_status
FROM receipt_items
