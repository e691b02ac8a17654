WITH days AS (
    SELECT vendor_id, sale_day, coalesce(sum(usd), 0) AS revenue FROM report
    WHERE sale_day IS NOT NULL GROUP BY 1, 2
)
SELECT d.vendor_id, d.sale_day, d.revenue::DOUBLE AS revenue_usd,
       (sum(e.revenue) FILTER (d.sale_day - e.sale_day <= 6))::DOUBLE AS trailing_usd,
       sum(e.revenue)::DOUBLE AS running_usd
FROM days d JOIN days e ON e.vendor_id = d.vendor_id AND e.sale_day <= d.sale_day
GROUP BY d.vendor_id, d.sale_day, d.revenue
