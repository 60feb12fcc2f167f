-- Wrapping a value in a list makes null count as a value.
SELECT
    user_id,
    count(*) AS n_rows,
    count(DISTINCT users) AS n_versions,
    concat_ws(
        ',',
        if(count(DISTINCT [active]) > 1, 'active', NULL),
        if(count(DISTINCT [created_date]) > 1, 'created_date', NULL),
        if(count(DISTINCT [last_login]) > 1, 'last_login', NULL),
        if(count(DISTINCT [role]) > 1, 'role', NULL),
        if(count(DISTINCT [sign_up_source]) > 1, 'sign_up_source', NULL),
        if(count(DISTINCT [state]) > 1, 'state', NULL)
    ) AS conflicting_columns
FROM users
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING n_rows > 1
