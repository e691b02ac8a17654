WITH latest AS (
    SELECT * FROM product_updates WHERE product_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_updated_date DESC NULLS LAST, product_price DESC, product_name DESC NULLS LAST) = 1
)
SELECT sale_id, product_id, product_name, quantity_sold, vendor_id, sale_date,
       product_price::BIGINT * quantity_sold AS sale_amount, sale_currency, arrival_date
FROM valid JOIN latest USING (product_id) ANTI JOIN product_list USING (product_id)
