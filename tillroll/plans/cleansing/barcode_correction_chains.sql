-- Walks backward from the ends of chains, so barcodes in or before a loop are never reached.
WITH RECURSIVE corrections AS (
    SELECT barcode, user_flagged_barcode AS corrected
    FROM cleaned_items
    ANTI JOIN brands USING (barcode)
    WHERE is_real AND is_flagged_real AND barcode <> user_flagged_barcode
    GROUP BY barcode, corrected
    QUALIFY 1 = row_number() OVER (PARTITION BY barcode ORDER BY count(*) DESC, corrected)
),
resolved (barcode, final_barcode, n_steps) AS (
    SELECT barcode, corrected, 1::BIGINT
    FROM corrections
    WHERE corrected NOT IN (SELECT barcode FROM corrections)
    UNION ALL
    SELECT corrections.barcode, final_barcode, n_steps + 1
    FROM corrections
    JOIN resolved ON resolved.barcode = corrected
)
SELECT
    barcode,
    final_barcode,
    n_steps,
    CASE
        WHEN final_barcode IS NULL THEN 'loop'
        WHEN final_barcode IN (SELECT barcode FROM brands) THEN 'catalogued'
        ELSE 'uncatalogued'
    END AS outcome
FROM corrections
LEFT JOIN resolved USING (barcode)
