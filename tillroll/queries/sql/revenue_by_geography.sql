SELECT CASE grouping(vendor_add_country, vendor_add_state, vendor_add_city)
            WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       vendor_add_country AS country, vendor_add_state AS state, vendor_add_city AS city,
       count(*) AS row_count, count(DISTINCT vendor_id) AS vendor_count,
       coalesce(sum(usd), 0)::DOUBLE AS revenue_usd
FROM report GROUP BY ROLLUP (vendor_add_country, vendor_add_state, vendor_add_city)
