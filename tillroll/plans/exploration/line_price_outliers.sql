SELECT *
FROM receipt_items
WHERE final_price IS NOT NULL
QUALIFY 100 * (rank() OVER (ORDER BY final_price) - 1) > 99 * (count(*) OVER () - 1)
ORDER BY final_price DESC
