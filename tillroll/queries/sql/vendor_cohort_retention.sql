WITH active AS (
    SELECT DISTINCT vendor_id, date_trunc('week', arrival_date)::DATE AS week
    FROM valid SEMI JOIN vendor_list USING (vendor_id)
),
expected AS (
    SELECT vendor_id, cohort_week,
           unnest(range(((SELECT day FROM newest) - cohort_week) // 7 + 1))::INT AS weeks_since
    FROM (SELECT vendor_id, min(week) AS cohort_week FROM active GROUP BY 1)
)
SELECT cohort_week, weeks_since, count(*) AS cohort_size, count(week) AS active_vendors,
       count(week) / count(*) AS retention
FROM expected e
LEFT JOIN active a ON a.vendor_id = e.vendor_id AND a.week = cohort_week + 7 * weeks_since
GROUP BY 1, 2
