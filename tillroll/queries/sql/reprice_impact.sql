WITH latest AS (
    SELECT * FROM (
        SELECT *, false AS is_update FROM product_list UNION ALL SELECT *, true FROM product_updates
    )
    WHERE product_price IS NOT NULL AND product_updated_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, is_update ORDER BY product_updated_date DESC, product_price DESC) = 1
)
SELECT o.product_id, o.product_price AS old_price, n.product_price AS new_price,
       count(s.product_id) AS valid_rows, coalesce(sum(s.quantity_sold), 0)::BIGINT AS units,
       ((new_price::HUGEINT - old_price) * units)::DOUBLE AS amount_change
FROM latest o
JOIN latest n ON n.product_id = o.product_id AND n.is_update AND NOT o.is_update
LEFT JOIN valid s ON s.product_id = o.product_id
WHERE n.product_updated_date > o.product_updated_date AND n.product_price <> o.product_price
GROUP BY 1, 2, 3
