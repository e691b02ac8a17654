SELECT sale_currency, product_price_currency, count(*) AS row_count,
       coalesce(sum(usd), 0)::DOUBLE AS reported_usd, sum(sale_amount / rate) AS corrected_usd
FROM report LEFT JOIN best_rates b ON b.currency_code = product_price_currency
WHERE product_price_currency <> sale_currency
GROUP BY 1, 2
