-- Each barcode's greatest brand id, name and category, taken separately.
SELECT barcode, max(COLUMNS('^(brand_id|name|category)$')) FROM brands GROUP BY barcode
