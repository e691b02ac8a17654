WITH cells AS (
    SELECT arrival_date,
           unnest(['sale_id', 'product_id', 'quantity_sold', 'vendor_id', 'sale_date', 'sale_amount',
                   'sale_currency']) AS column_name,
           unnest([sale_id, product_id, quantity_sold::VARCHAR, vendor_id, sale_date::VARCHAR,
                   (sale_amount + 0)::VARCHAR, sale_currency]) AS value
    FROM sales_landing
)
SELECT arrival_date, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0)::BIGINT AS padded_count
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY 1, 2
