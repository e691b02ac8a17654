SELECT sale_day, coalesce(sum(usd), 0)::DOUBLE AS revenue_usd, first_arrival,
       max(arrival_date) AS last_arrival,
       coalesce(sum(usd) FILTER (arrival_date = first_arrival), 0)::DOUBLE AS first_usd,
       count(DISTINCT arrival_date) - 1 AS restatements
FROM (SELECT *, min(arrival_date) OVER (PARTITION BY sale_day) AS first_arrival FROM report)
GROUP BY sale_day, first_arrival
