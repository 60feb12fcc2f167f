WITH catalogue AS (
    SELECT
        barcode,
        max(nullif(trim(regexp_replace(lower(name), '[\s\v]+', ' ', 'g'), ' '), '')) AS listed_name
    FROM brands
    GROUP BY ALL
)
SELECT
    * EXCLUDE (cleaned, is_real, is_flagged_real, dictionary_name, listed_name),
    coalesce(listed_name, dictionary_name) AS resolved_brand,
    CASE
        WHEN listed_name IS NOT NULL THEN 'catalogue'
        WHEN dictionary_name IS NOT NULL THEN 'description'
        ELSE 'none'
    END AS brand_source
FROM named_items
LEFT JOIN catalogue USING (barcode)
