WITH days AS (
    SELECT arrival_date, count(*) AS n,
           count(*) FILTER (quantity_sold IS NULL OR vendor_id IS NULL) AS held
    FROM sales_landing GROUP BY 1
)
SELECT d.arrival_date, d.n AS row_count, d.held / d.n AS held_share, avg(b.n) AS usual_rows,
       sum(b.held) / sum(b.n) AS usual_share,
       coalesce(d.n < avg(b.n) / 2, false) AS too_small,
       coalesce(2 * d.held * sum(b.n) > 3 * d.n * sum(b.held), false) AS too_incomplete
FROM days d LEFT JOIN days b ON d.arrival_date - b.arrival_date BETWEEN 1 AND 7
GROUP BY d.arrival_date, d.n, d.held
