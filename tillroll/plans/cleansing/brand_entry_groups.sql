WITH RECURSIVE holders AS (
    SELECT brand_id, 'barcode ' || barcode AS link FROM brands WHERE barcode <> ''
    UNION SELECT brand_id, 'code ' || brand_code FROM brands WHERE brand_code <> ''
),
neighbors AS (
    SELECT DISTINCT one.brand_id AS via, other.brand_id AS neighbor
    FROM holders AS one
    JOIN holders AS other USING (link)
    WHERE other.brand_id IS NOT NULL
),
reachable (brand_id, member) AS (
    SELECT brand_id, brand_id FROM brands WHERE brand_id IS NOT NULL
    UNION SELECT brand_id, neighbor FROM reachable JOIN neighbors ON via = member
)
SELECT brand_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
