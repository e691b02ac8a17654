SELECT coalesce(s.vendor_id, owner) AS vendor_id, count(*) AS row_count,
       count(*) FILTER (quantity_sold IS NULL) AS missing_quantity,
       count(*) FILTER (s.vendor_id IS NULL) AS missing_vendor,
       count(*) FILTER (quantity_sold IS NULL OR s.vendor_id IS NULL) AS incomplete,
       avg((quantity_sold IS NULL OR s.vendor_id IS NULL)::INT) AS incomplete_share
FROM sales_landing s
LEFT JOIN (SELECT sale_id, max(vendor_id) AS owner FROM sales_landing GROUP BY 1) USING (sale_id)
GROUP BY 1
