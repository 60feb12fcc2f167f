SELECT
    count(*) AS total_rows,
    count(COLUMNS('.*')) AS 'non_null_\0',
    count(*) - count(COLUMNS('.*')) AS 'missing_\0'
FROM receipt_items
