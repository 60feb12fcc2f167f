SELECT * FROM brands QUALIFY count(barcode) OVER (PARTITION BY barcode) >= 2
