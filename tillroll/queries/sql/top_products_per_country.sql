SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product_id)::INT AS rank_no,
       product_id, units, revenue::DOUBLE AS revenue_usd
FROM (
    SELECT vendor_add_country AS country, product_id, sum(quantity_sold)::BIGINT AS units,
           coalesce(sum(usd), 0) AS revenue
    FROM report GROUP BY 1, 2
)
QUALIFY rank_no <= 10
