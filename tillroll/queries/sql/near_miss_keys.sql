WITH keys AS (
    SELECT *, translate(trim(value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                  AS plain
    FROM (
        SELECT 'product_id' AS field_name, product_id AS value, true AS listed FROM product_list
        UNION ALL SELECT 'vendor_id', vendor_id, true FROM vendor_list
        UNION ALL SELECT 'sale_currency', currency_code, true FROM usd_rates
        UNION ALL SELECT 'product_id', product_id, false FROM sales_landing
        UNION ALL SELECT 'vendor_id', vendor_id, false FROM sales_landing
        UNION ALL SELECT 'sale_currency', sale_currency, false FROM sales_landing
    )
)
SELECT field_name, raw_value, suggested_value, row_count
FROM (
    SELECT field_name, plain, value AS raw_value, count(*) AS row_count FROM keys
    GROUP BY ALL HAVING NOT bool_or(listed)
)
JOIN (SELECT field_name, plain, min(value) AS suggested_value FROM keys WHERE listed GROUP BY ALL)
    USING (field_name, plain)
WHERE plain <> ''
