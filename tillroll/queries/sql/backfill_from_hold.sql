SELECT s.sale_id, s.product_id, coalesce(s.quantity_sold, h.quantity_sold) AS quantity_sold,
       coalesce(s.vendor_id, h.vendor_id) AS vendor_id, s.sale_date, s.sale_amount, s.sale_currency
FROM sales_landing s LEFT JOIN opening_hold h ON h.sale_id = s.sale_id
