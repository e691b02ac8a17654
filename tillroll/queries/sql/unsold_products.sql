SELECT p.product_id, max(arrival_date) AS last_arrival,
       coalesce(sum(quantity_sold), 0)::BIGINT AS earlier_units
FROM (SELECT DISTINCT product_id FROM product_list WHERE product_id IS NOT NULL) p
LEFT JOIN valid s ON s.product_id = p.product_id AND s.quantity_sold > 0
GROUP BY 1
HAVING count(*) FILTER (arrival_date >= (SELECT day FROM newest) - 13) = 0
