SELECT
    CASE
        WHEN description = upper(description) AND description = lower(description) THEN 'letterless'
        WHEN description = upper(description) THEN 'upper'
        WHEN description = lower(description) THEN 'lower'
        ELSE 'mixed'
    END AS case_style,
    count(*) AS n_rows
FROM receipt_items
WHERE description IS NOT NULL
GROUP BY ALL
