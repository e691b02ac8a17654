WITH valued AS (
    SELECT h.vendor_id, coalesce(h.quantity_sold, usual) * price / rate AS value
    FROM opening_hold h
    ANTI JOIN valid USING (sale_id)
    LEFT JOIN (SELECT product_id, avg(quantity_sold) AS usual FROM valid GROUP BY 1) USING (product_id)
    LEFT JOIN (SELECT product_id, max(product_price) AS price FROM product_list GROUP BY 1)
        USING (product_id)
    LEFT JOIN best_rates ON currency_code = h.sale_currency
)
SELECT vendor_id, count(*) AS open_holds, count(value) AS valued_holds,
       coalesce(sum(value), 0) AS value_usd
FROM valued GROUP BY 1
