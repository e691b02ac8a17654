WITH waits AS (
    SELECT hold_reason, date_trunc('week', held_from)::DATE AS week_start, count(*) AS holds,
           count(released_on) AS released, avg(released_on - held_from) AS mean_days,
           list_sort(list(released_on - held_from) FILTER (released_on IS NOT NULL)) AS sorted
    FROM holds WHERE held_from IS NOT NULL GROUP BY 1, 2
)
SELECT * EXCLUDE (sorted), sorted[(released * 50 + 99) // 100]::INT AS median_days,
       sorted[(released * 90 + 99) // 100]::INT AS p90_days
FROM waits
