-- Relations that several statements use. They favour plainness over speed.
WITH RECURSIVE
valid AS (
    SELECT * FROM sales_landing WHERE quantity_sold IS NOT NULL AND vendor_id IS NOT NULL
),
incomplete AS (
    SELECT *,
           CASE WHEN quantity_sold IS NULL THEN 'Qty_Sold Missing' ELSE 'Vendor_ID Missing' END
               AS hold_reason
    FROM sales_landing WHERE quantity_sold IS NULL OR vendor_id IS NULL
),
newest AS (
    SELECT max(arrival_date) AS day FROM sales_landing
),
holds AS (
    SELECT h.*,
           (SELECT min(v.arrival_date) FROM valid v
            WHERE v.sale_id = h.sale_id AND v.arrival_date > coalesce(h.held_from, DATE '0001-01-01'))
               AS released_on
    FROM (
        SELECT * EXCLUDE (arrival_date), arrival_date AS held_from FROM incomplete
        UNION ALL BY NAME
        SELECT * FROM opening_hold
    ) h
),
priced AS (
    SELECT s.sale_id, s.product_id, p.product_name, s.quantity_sold, s.vendor_id, s.sale_date,
           p.product_price::BIGINT * s.quantity_sold AS sale_amount, s.sale_currency, s.arrival_date,
           p.product_price_currency
    FROM valid s JOIN product_list p USING (product_id)
),
-- Going through text rounds the decimal digits that a person would see, halves away from zero.
report AS (
    SELECT s.*, v.* EXCLUDE (vendor_id), r.*,
           (s.sale_amount::DOUBLE / nullif(r.exchange_rate, 0))::VARCHAR::DECIMAL(38, 2) AS usd,
           s.sale_date::DATE AS sale_day
    FROM priced s
    JOIN vendor_list v USING (vendor_id)
    JOIN usd_rates r ON r.currency_code = s.sale_currency
),
best_rates AS (
    SELECT currency_code, max(exchange_rate) AS rate FROM usd_rates WHERE exchange_rate > 0 GROUP BY 1
),
line_fields AS (
    SELECT line, arrival_date,
           list_transform(
               regexp_extract_all(line || '|', '("[^"]*"|[^|]*)\|', 1),
               lambda f: nullif(regexp_replace(f, '^"([^"]*)"$', '\1'), '')
           ) AS f
    FROM landing_lines WHERE trim(line, ' ') <> ''
),
parsed_lines AS (
    SELECT line, f, f[1] AS sale_id, f[2] AS product_id,
           CASE WHEN regexp_full_match(f[3], '[+-]?\d+') THEN try_cast(f[3] AS INT) END
               AS quantity_sold,
           f[4] AS vendor_id,
           CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                     AND f[5] NOT LIKE '0000%'
                THEN try_strptime(f[5], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END AS sale_date,
           CASE WHEN regexp_full_match(f[6], '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(f[6] AS DOUBLE) END
               AS sale_amount,
           f[7] AS sale_currency, arrival_date
    FROM line_fields
)
