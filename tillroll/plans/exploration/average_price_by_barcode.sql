SELECT
    barcode,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS average_price
FROM (
    SELECT barcode, (sum(item_price) * 100)::HUGEINT AS cents, count(item_price) AS n
    FROM receipt_items
    GROUP BY ALL
)
