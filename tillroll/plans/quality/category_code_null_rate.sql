SELECT avg((category_code IS NULL)::INTEGER) AS pct FROM brands
