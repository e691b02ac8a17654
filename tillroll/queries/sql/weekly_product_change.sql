WITH weeks AS (
    SELECT product_id, date_trunc('week', sale_date)::DATE AS week_start,
           sum(quantity_sold)::BIGINT AS units, count(DISTINCT vendor_id) AS vendor_count
    FROM valid WHERE product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT w.*, coalesce(p.units, 0) AS previous_units,
       CASE WHEN p.units > 0 THEN (w.units - p.units) / p.units END AS growth
FROM weeks w LEFT JOIN weeks p ON p.product_id = w.product_id AND p.week_start = w.week_start - 7
