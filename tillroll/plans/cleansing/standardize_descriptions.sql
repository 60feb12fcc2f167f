SELECT
    cleaned AS cleaned_description,
    first(description ORDER BY n DESC, description) AS standard_description,
    count(*) AS n_spellings,
    sum(n)::BIGINT AS n_items
FROM (SELECT cleaned, description, count(*) AS n FROM cleaned_items GROUP BY ALL)
WHERE cleaned IS NOT NULL
GROUP BY cleaned
