SELECT
    count(*) FILTER (is_duplicated) AS num_duplicated_user_id,
    count(*) AS num_total_user_id,
    avg(is_duplicated::INTEGER) AS duplicated_pct
FROM (
    SELECT count(*) > count(DISTINCT [created_date]) AS is_duplicated
    FROM users
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
