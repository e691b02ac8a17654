WITH ranked AS (
    SELECT *, row_number() OVER by_revenue AS rank_no, sum(revenue) OVER by_revenue AS up_to,
           sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(usd) AS revenue FROM report GROUP BY 1 HAVING revenue > 0)
    WINDOW by_revenue AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, rank_no, revenue::DOUBLE AS revenue_usd,
       up_to::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (up_to - revenue) * 100 < total * 80 THEN 'A'
            WHEN (up_to - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
