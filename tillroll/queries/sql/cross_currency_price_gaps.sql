WITH offers AS (
    SELECT translate(regexp_replace(trim(product_name, ' '), ' +', ' ', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key,
           product_id, currency_code, product_price / rate AS usd
    FROM product_list JOIN best_rates ON currency_code = product_price_currency
    WHERE product_id IS NOT NULL AND product_price > 0
)
SELECT name_key, count(DISTINCT product_id) AS products, count(DISTINCT currency_code) AS currencies,
       min(usd) AS min_usd, max(usd) AS max_usd, max(usd) / min(usd) AS price_ratio
FROM offers WHERE name_key <> '' GROUP BY 1 HAVING currencies > 1
