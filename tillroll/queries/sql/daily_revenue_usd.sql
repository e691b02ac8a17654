SELECT sale_day, sale_currency, count(*) AS row_count, sum(quantity_sold)::BIGINT AS units,
       coalesce(sum(sale_amount), 0)::DOUBLE AS local_amount, coalesce(sum(usd), 0)::DOUBLE AS revenue_usd
FROM report GROUP BY 1, 2
