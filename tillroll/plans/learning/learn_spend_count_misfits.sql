WITH points AS (
    SELECT receipt_id, purchased_item_count, total_spent,
        ln(total_spent) AS y, ln(purchased_item_count) AS x
    FROM receipts
    WHERE total_spent > 0 AND purchased_item_count > 0
),
fitted AS (
    SELECT *, regr_intercept(y, x) OVER () + regr_slope(y, x) OVER () * x AS fit
    FROM points
    QUALIFY count(*) OVER () >= 3 AND min(x) OVER () < max(x) OVER ()
),
scaled AS (
    SELECT *, sqrt(sum((y - fit) ** 2) OVER () / (count(*) OVER () - 2)) AS s FROM fitted
)
SELECT
    receipt_id,
    purchased_item_count,
    total_spent,
    exp(fit) AS expected_spend,
    (y - fit) / s AS z_score
FROM scaled
WHERE s > 1e-12 AND abs(y - fit) > 3 * s
