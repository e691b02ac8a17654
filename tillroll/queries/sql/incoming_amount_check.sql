SELECT sale_id, product_id, vendor_id, arrival_date, sale_amount AS sent_amount,
       product_price::BIGINT * quantity_sold AS list_amount, sale_amount - list_amount AS difference
FROM valid JOIN product_list USING (product_id)
WHERE abs(difference) > 0.005
