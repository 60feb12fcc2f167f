SELECT
    line_id,
    brand_id,
    barcode,
    coalesce(stored_owner, first_claimant) AS owner_brand_id,
    CASE
        WHEN brand_id IS NULL OR barcode IS NULL THEN 'incomplete'
        WHEN brand_id = owner_brand_id THEN 'accepted'
        ELSE 'conflict'
    END AS verdict
FROM typed_brands
LEFT JOIN (SELECT barcode, min(brand_id) AS stored_owner FROM brands GROUP BY ALL) USING (barcode)
LEFT JOIN (
    SELECT barcode, arg_min(brand_id, line_id) AS first_claimant FROM typed_brands GROUP BY ALL
) USING (barcode)
