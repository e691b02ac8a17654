WITH heard AS (
    SELECT vendor_id, arrival_date, count(*) AS n FROM sales_landing
    WHERE vendor_id IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT a.vendor_id, a.arrival_date + 1 AS gap_start,
           coalesce(b.arrival_date - 1, (SELECT day FROM newest)) AS gap_end, b.n
    FROM heard a ASOF LEFT JOIN heard b ON a.vendor_id = b.vendor_id AND a.arrival_date < b.arrival_date
)
SELECT * EXCLUDE (n), (gap_end - gap_start + 1)::INT AS silent_days, n AS rows_on_return
FROM gaps WHERE silent_days >= 3
