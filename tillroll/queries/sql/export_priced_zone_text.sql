WITH texts AS (
    SELECT *, list_transform(
        [sale_id, product_id, product_name, vendor_id, sale_currency],
        lambda t: CASE
            WHEN t IS NULL THEN ''
            WHEN t = '' OR regexp_matches(t, '[|"\r\n]')
                THEN '"' || replace(replace(t, '\', '\\'), '"', '\"') || '"'
            ELSE t END) AS t
    FROM priced
)
SELECT concat_ws('|', t[1], t[2], t[3], quantity_sold, t[4],
                 coalesce(strftime(sale_date, '%Y-%m-%dT%H:%M:%S.%g') || '+05:30', ''),
                 coalesce(sale_amount::VARCHAR, ''), t[5]) AS line,
       arrival_date
FROM texts
