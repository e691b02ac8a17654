WITH spans AS (SELECT held_from, released_on, count(*) AS n FROM holds GROUP BY ALL)
SELECT d AS arrival_date,
       coalesce(sum(n) FILTER (coalesce(held_from < d, true) AND coalesce(released_on >= d, true)), 0)::BIGINT
           AS opening,
       coalesce(sum(n) FILTER (held_from = d), 0)::BIGINT AS added,
       coalesce(sum(n) FILTER (released_on = d), 0)::BIGINT AS released,
       coalesce(sum(n) FILTER (coalesce(held_from <= d, true) AND coalesce(released_on > d, true)), 0)::BIGINT
           AS closing
FROM (SELECT DISTINCT arrival_date AS d FROM sales_landing) LEFT JOIN spans ON true
GROUP BY d
