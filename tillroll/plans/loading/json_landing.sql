SELECT
    export_name,
    line_id,
    CASE
        WHEN document IS NOT NULL THEN 'landed'
        WHEN regexp_full_match(doc, '[\s\v]*') THEN 'blank'
        ELSE 'rejected'
    END AS outcome,
    document ->> '$._id."$oid"' AS doc_id,
    len(json_keys(document))::INTEGER AS n_keys
FROM export_lines
