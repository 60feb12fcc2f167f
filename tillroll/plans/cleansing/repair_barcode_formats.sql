WITH unknown AS (
    SELECT barcode, count(*) AS n_items
    FROM cleaned_items
    ANTI JOIN brands USING (barcode)
    WHERE is_real AND regexp_full_match(barcode, '[\s\v]*[0-9]*[1-9][0-9]*[\s\v]*')
    GROUP BY ALL
)
SELECT unknown.barcode, min(brands.barcode) AS repaired_barcode, n_items
FROM unknown
JOIN brands
    ON regexp_replace(unknown.barcode, '^[\s\v]*0*|[\s\v]+$', '', 'g')
        = regexp_replace(brands.barcode, '^[\s\v]*0*|[\s\v]+$', '', 'g')
GROUP BY unknown.barcode, n_items
HAVING count(DISTINCT brands.barcode) = 1
