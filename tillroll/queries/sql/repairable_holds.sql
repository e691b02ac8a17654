SELECT sale_id,
       first(q ORDER BY arrival_date DESC NULLS LAST, q DESC) FILTER (q IS NOT NULL) AS quantity_sold,
       first(v ORDER BY arrival_date DESC NULLS LAST, v DESC) FILTER (v IS NOT NULL) AS vendor_id,
       count(*) AS row_count,
       count(DISTINCT q) > 1 OR count(DISTINCT v) > 1 AS conflicting
FROM (
    SELECT sale_id, quantity_sold AS q, vendor_id AS v, arrival_date FROM sales_landing
    UNION ALL
    SELECT sale_id, quantity_sold, vendor_id, NULL FROM opening_hold
)
WHERE sale_id IS NOT NULL
GROUP BY sale_id
HAVING count(q) > 0 AND count(v) > 0 AND NOT bool_or(q IS NOT NULL AND v IS NOT NULL)
