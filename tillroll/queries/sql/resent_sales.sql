SELECT sale_id, count(*) AS copies,
       count(DISTINCT (product_id, quantity_sold, vendor_id, sale_date, sale_amount, sale_currency))
           AS versions,
       min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival,
       sum(quantity_sold)::BIGINT AS units_counted
FROM valid WHERE sale_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
