WITH claims AS (
    SELECT barcode, trim(regexp_replace(lower(name), '[\s\v]+', ' ', 'g'), ' ') AS brand
    FROM brands
    WHERE barcode IS NOT NULL AND brand <> ''
    GROUP BY barcode, brand
    QUALIFY count(*) OVER (PARTITION BY barcode) > 1
),
votes AS (
    SELECT barcode, final_price, arg_max(brand, length(brand)) AS brand
    FROM (SELECT *, row_number() OVER () AS item_no FROM cleaned_items)
    JOIN claims USING (barcode)
    WHERE starts_with(cleaned || ' ', brand || ' ')
    GROUP BY item_no, barcode, final_price
),
support AS (
    SELECT barcode, brand, count(votes.brand) AS n_items, sum(final_price) AS spend,
        n_items = max(n_items) OVER (PARTITION BY barcode) AS leads
    FROM claims LEFT JOIN votes USING (barcode, brand)
    GROUP BY barcode, brand
)
SELECT barcode, brand, n_items, spend::DECIMAL(28, 2) AS total_spend,
    CASE
        WHEN count_if(leads) OVER (PARTITION BY barcode) > 1 THEN 'undecided'
        WHEN leads THEN 'owner'
        ELSE 'misattributed'
    END AS verdict
FROM support
