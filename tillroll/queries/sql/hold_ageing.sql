WITH aged AS (
    SELECT *, (SELECT day FROM newest) - sale_date::DATE AS age FROM holds WHERE released_on IS NULL
)
SELECT hold_reason,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'future' WHEN age <= 7 THEN '0-7'
            WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE 'over 90' END AS age_band,
       count(*) AS holds, count(DISTINCT sale_id) AS sale_ids
FROM aged GROUP BY 1, 2
