-- Each cleaned item with the longest dictionary name that its description begins with.
WITH names AS (
    SELECT trim(regexp_replace(lower(brand_name), '[\s\v]+', ' ', 'g'), ' ') AS name
    FROM brand_dictionary
),
matches AS (
    SELECT cleaned, arg_max(name, length(name)) AS dictionary_name
    FROM (SELECT DISTINCT cleaned FROM cleaned_items)
    JOIN names
        ON split_part(cleaned, ' ', 1) = split_part(name, ' ', 1)
        AND starts_with(cleaned || ' ', name || ' ')
    WHERE len(string_split(name, ' ')) <= 3
    GROUP BY cleaned
)
SELECT * FROM cleaned_items LEFT JOIN matches USING (cleaned)
