WITH names (column_name) AS (
    VALUES ('active'), ('created_date'), ('last_login'), ('role'), ('sign_up_source'), ('state')
),
gaps AS (
    SELECT column_name, user_id, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing
    FROM (SELECT user_id, COLUMNS(* EXCLUDE (user_id)) IS NULL FROM users)
    UNPIVOT (is_missing FOR column_name IN (
        active, created_date, last_login, role, sign_up_source, state
    ))
    GROUP BY ALL
    HAVING n_missing > 0
)
SELECT
    column_name,
    coalesce(sum(n_missing), 0)::BIGINT AS missing_rows,
    count(user_id) AS accounts_affected,
    count(user_id) FILTER (n_missing = n_rows) AS accounts_without_value,
    any_value(user_id ORDER BY n_missing DESC, user_id) AS top_user_id,
    coalesce(max(n_missing) FILTER (user_id IS NOT NULL), 0) AS top_user_rows
FROM names LEFT JOIN gaps USING (column_name)
GROUP BY column_name
