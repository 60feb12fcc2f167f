-- The user documents, typed, with their line.
SELECT
    document ->> '$._id."$oid"' AS user_id,
    MAP {'true': true, 'false': false}[document ->> '$.active'] AS active,
    epoch_ms(try_cast(document ->> '$.createdDate."$date"' AS BIGINT)) AS created_date,
    epoch_ms(try_cast(document ->> '$.lastLogin."$date"' AS BIGINT)) AS last_login,
    document ->> '$.role' AS role,
    document ->> '$.signUpSource' AS sign_up_source,
    document ->> '$.state' AS state,
    line_id
FROM export_lines
WHERE export_name = 'users' AND document IS NOT NULL
