SELECT sale_id, product_id FROM sales_landing
