SELECT
    export_name,
    file_name,
    first(file_name) OVER (PARTITION BY export_name, payload ORDER BY staged_at, file_name)
        AS original_file_name
FROM staged_files
WHERE octet_length(payload) > 0
QUALIFY file_name <> original_file_name
