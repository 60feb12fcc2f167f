SELECT barcode, count(*) AS cnt FROM brands GROUP BY ALL HAVING cnt >= 2
