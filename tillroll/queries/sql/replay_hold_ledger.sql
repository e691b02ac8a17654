SELECT sale_id, product_id, quantity_sold, vendor_id, sale_date, sale_amount, sale_currency,
       hold_reason, held_from
FROM holds h
WHERE released_on IS NULL
  AND (sale_id IS NOT NULL OR NOT EXISTS (
      SELECT 1 FROM (SELECT DISTINCT released_on FROM holds) r
      WHERE r.released_on > coalesce(h.held_from, DATE '0001-01-01')))
