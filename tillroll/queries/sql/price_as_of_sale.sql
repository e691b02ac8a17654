WITH records AS (
    SELECT product_id, product_updated_date AS price_date, max(product_price) AS product_price
    FROM (SELECT * FROM product_list UNION ALL SELECT * FROM product_updates)
    WHERE product_price IS NOT NULL AND product_updated_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT sale_id, s.product_id, quantity_sold, sale_date, arrival_date, product_price, price_date,
       product_price::BIGINT * quantity_sold AS sale_amount
FROM valid s ASOF LEFT JOIN records r ON r.product_id = s.product_id AND s.sale_date >= r.price_date
