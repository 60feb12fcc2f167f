-- Each item with its cleaned description, and whether its two barcodes are real.
SELECT
    *,
    nullif(trim(regexp_replace(lower(description), '[\s\v]+', ' ', 'g'), ' '), '') AS cleaned,
    (barcode NOT IN ('', '4011', '1234')) IS TRUE AS is_real,
    (user_flagged_barcode NOT IN ('', '4011', '1234')) IS TRUE AS is_flagged_real
FROM receipt_items
