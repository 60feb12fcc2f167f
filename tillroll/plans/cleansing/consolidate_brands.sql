SELECT *, if(barcode IS NULL, 1, count(*) OVER (PARTITION BY barcode)) AS n_merged
FROM brands
QUALIFY barcode IS NULL OR 1 = row_number() OVER (
    PARTITION BY barcode
    ORDER BY brand_id, brand_code, category, category_code, cpg_id, cpg_ref, name, top_brand
)
