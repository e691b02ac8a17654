WITH quartiles AS (
    SELECT product_id, sorted[(len(sorted) + 3) // 4] AS q1, sorted[(len(sorted) * 3 + 3) // 4] AS q3,
           greatest(q3::BIGINT - q1, 1) AS spread
    FROM (SELECT product_id, list_sort(list(quantity_sold)) AS sorted FROM valid GROUP BY 1)
    WHERE len(sorted) >= 20
)
SELECT sale_id, product_id, vendor_id, arrival_date, quantity_sold, q1, q3
FROM valid JOIN quartiles USING (product_id)
WHERE quantity_sold > q3 + 3 * spread OR quantity_sold < q1 - 3 * spread
