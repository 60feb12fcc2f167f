SELECT DISTINCT category, category_code FROM brands
