SELECT
    line_id,
    receipt_id,
    item_no,
    CASE coalesce(json_type(item), 'NULL')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_type,
    if(json_type(item) = 'OBJECT', len(json_keys(item)), NULL)::INTEGER AS n_keys
FROM item_elements
