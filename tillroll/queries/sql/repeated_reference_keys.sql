SELECT 'product_list' AS list_name, product_id AS key_value, count(*) AS row_count,
       count(DISTINCT p) AS versions,
       (SELECT count(*) FROM valid s WHERE s.product_id = p.product_id) AS valid_rows
FROM product_list p WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'vendor_list', vendor_id, count(*), count(DISTINCT v),
       (SELECT count(*) FROM valid s WHERE s.vendor_id = v.vendor_id)
FROM vendor_list v WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1
UNION ALL
SELECT 'usd_rates', currency_code, count(*), count(DISTINCT r),
       (SELECT count(*) FROM valid s WHERE s.sale_currency = r.currency_code)
FROM usd_rates r WHERE currency_code IS NOT NULL GROUP BY currency_code HAVING count(*) > 1
