SELECT *, min(arrival_date) OVER (PARTITION BY sale_id) AS first_arrival
FROM valid WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sale_id
    ORDER BY arrival_date DESC, quantity_sold DESC, vendor_id DESC, product_id DESC NULLS LAST,
             sale_date DESC NULLS LAST, sale_currency DESC NULLS LAST, sale_amount DESC NULLS LAST) = 1
