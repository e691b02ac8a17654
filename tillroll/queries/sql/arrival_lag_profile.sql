WITH days AS (
    SELECT arrival_date, count(*) AS row_count, count(*) FILTER (lag IS NULL) AS undated,
           count(*) FILTER (lag < 0) AS future, count(*) FILTER (lag > 7) AS late,
           list_sort(list(lag) FILTER (lag >= 0)) AS sorted
    FROM (SELECT arrival_date, (arrival_date - sale_date::DATE)::INT AS lag FROM sales_landing)
    GROUP BY 1
)
SELECT * EXCLUDE (sorted), sorted[(len(sorted) * 50 + 99) // 100] AS median_lag,
       sorted[(len(sorted) * 95 + 99) // 100] AS p95_lag, sorted[-1] AS max_lag
FROM days
