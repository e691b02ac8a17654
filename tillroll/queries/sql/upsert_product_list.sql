SELECT * EXCLUDE (is_update),
       CASE WHEN bool_and(is_update) OVER (PARTITION BY product_id) THEN 'inserted'
            WHEN is_update THEN 'updated' ELSE 'kept' END AS change_type
FROM (SELECT *, false AS is_update FROM product_list UNION ALL SELECT *, true FROM product_updates)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_updated_date DESC NULLS LAST, is_update DESC, product_price DESC NULLS LAST,
             product_name DESC NULLS LAST, product_price_currency DESC NULLS LAST) = 1
