WITH mentions AS (
    SELECT 'product' AS subject, product_id AS id, 1 + (arrival_date >= DATE '2024-03-01')::INT AS load,
           false AS listed, NULL::VARCHAR AS name, NULL::TIMESTAMP AS updated
    FROM valid
    UNION ALL
    SELECT 'vendor', vendor_id, 1 + (arrival_date >= DATE '2024-03-01')::INT, false, NULL, NULL FROM valid
    UNION ALL SELECT 'product', product_id, 1, true, product_name, product_updated_date FROM product_list
    UNION ALL SELECT 'product', product_id, 2, true, product_name, product_updated_date FROM product_updates
    UNION ALL SELECT 'vendor', vendor_id, 1, true, vendor_name, vendor_updated_date FROM vendor_list
    UNION ALL SELECT 'vendor', vendor_id, 2, true, vendor_name, vendor_updated_date FROM vendor_updates
),
members AS (
    SELECT subject, id, row_number() OVER (PARTITION BY subject ORDER BY min(load), id) AS key,
           bool_or(listed) AS listed,
           first(name ORDER BY updated DESC NULLS LAST, name DESC NULLS LAST) AS name
    FROM mentions WHERE id IS NOT NULL GROUP BY subject, id
)
SELECT sale_id, arrival_date, sale_date, quantity_sold, sale_currency,
       coalesce(p.key, 0) AS product_key, product_id, p.name AS product_name,
       coalesce(p.listed, false) AS product_listed,
       v.key AS vendor_key, vendor_id, v.name AS vendor_name, v.listed AS vendor_listed
FROM valid
LEFT JOIN members p ON p.subject = 'product' AND p.id = product_id
JOIN members v ON v.subject = 'vendor' AND v.id = vendor_id
