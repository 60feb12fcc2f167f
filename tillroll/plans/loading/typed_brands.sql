-- The brand documents, typed, with their line.
SELECT
    document ->> '$._id."$oid"' AS brand_id,
    document ->> '$.barcode' AS barcode,
    document ->> '$.brandCode' AS brand_code,
    document ->> '$.category' AS category,
    document ->> '$.categoryCode' AS category_code,
    document ->> '$.cpg."$id"."$oid"' AS cpg_id,
    document ->> '$.cpg."$ref"' AS cpg_ref,
    document ->> '$.name' AS name,
    MAP {'true': true, 'false': false}[document ->> '$.topBrand'] AS top_brand,
    line_id
FROM export_lines
WHERE export_name = 'brands' AND document IS NOT NULL
