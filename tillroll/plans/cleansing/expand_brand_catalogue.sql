SELECT
    barcode,
    dictionary_name AS name,
    count(dictionary_name) AS n_votes,
    (sum(count(*)) OVER (PARTITION BY barcode))::BIGINT AS n_items
FROM named_items
ANTI JOIN brands USING (barcode)
WHERE is_real
GROUP BY barcode, dictionary_name
QUALIFY n_votes > 0
    AND 1 = row_number() OVER (PARTITION BY barcode ORDER BY n_votes DESC, dictionary_name)
