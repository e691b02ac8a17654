SELECT sale_id, product_id, vendor_id, sale_currency, arrival_date,
       NOT EXISTS (SELECT 1 FROM product_list p WHERE p.product_id = s.product_id) AS no_product,
       NOT EXISTS (SELECT 1 FROM vendor_list v WHERE v.vendor_id = s.vendor_id) AS no_vendor,
       NOT EXISTS (SELECT 1 FROM usd_rates r WHERE r.currency_code = s.sale_currency) AS no_rate
FROM valid s
WHERE no_product OR no_vendor OR no_rate
