WITH usual AS (
    SELECT category, category_code AS usual_code
    FROM brands
    WHERE category_code IS NOT NULL
    GROUP BY category, category_code
    QUALIFY 1 = row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, category_code)
)
SELECT
    brand_id,
    barcode,
    category,
    coalesce(brands.category_code, usual_code) AS category_code,
    brands.category_code IS NULL AND usual_code IS NOT NULL AS was_filled
FROM brands
LEFT JOIN usual USING (category)
