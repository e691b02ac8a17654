WITH pairs AS (
    SELECT h.hold_reason,
           unnest(['product_id', 'quantity_sold', 'vendor_id', 'sale_date', 'sale_amount', 'sale_currency'])
               AS field_name,
           unnest([h.product_id, h.quantity_sold::VARCHAR, h.vendor_id, h.sale_date::VARCHAR,
                   (h.sale_amount + 0)::VARCHAR, h.sale_currency]) AS held,
           unnest([v.product_id, v.quantity_sold::VARCHAR, v.vendor_id, v.sale_date::VARCHAR,
                   (v.sale_amount + 0)::VARCHAR, v.sale_currency]) AS sent
    FROM opening_hold h JOIN valid v USING (sale_id)
)
SELECT hold_reason, field_name,
       count(*) FILTER (held IS NULL AND sent IS NOT NULL) AS filled,
       count(*) FILTER (held IS NOT NULL AND sent IS NULL) AS cleared,
       count(*) FILTER (held <> sent) AS changed,
       count(*) FILTER (held IS NOT DISTINCT FROM sent) AS unchanged
FROM pairs GROUP BY 1, 2
