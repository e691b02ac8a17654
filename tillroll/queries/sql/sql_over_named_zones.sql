SELECT sale_currency, count(*) AS row_count, count(DISTINCT product_id) AS products,
       sum(quantity_sold)::BIGINT AS units, sum(sale_amount)::DOUBLE AS local_amount
FROM priced GROUP BY 1
