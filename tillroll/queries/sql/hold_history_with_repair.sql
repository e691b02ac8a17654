-- The ledger one day per step. A marker row keeps the recursion going through an empty ledger.
WITH RECURSIVE run_days AS (
    SELECT arrival_date, row_number() OVER (ORDER BY arrival_date) AS step
    FROM (SELECT DISTINCT arrival_date FROM sales_landing)
),
runs(step, outcome, sale_id, product_id, quantity_sold, vendor_id, hold_reason, held_from, ended_on) AS (
    SELECT 0::BIGINT, 'open', sale_id, product_id, quantity_sold, vendor_id, hold_reason,
           NULL::DATE, NULL::DATE
    FROM opening_hold
    UNION ALL
    SELECT 0, 'marker', NULL, NULL, NULL, NULL, NULL, NULL, NULL
    UNION ALL (
        WITH today AS (
            SELECT d.* FROM run_days d JOIN runs r ON r.outcome = 'marker' AND d.step = r.step + 1
        ),
        ledger AS (SELECT * FROM runs WHERE outcome = 'open'),
        filled AS (
            SELECT step, arrival_date, s.sale_id, product_id,
                   coalesce(quantity_sold, known_quantity) AS quantity,
                   coalesce(vendor_id, known_vendor) AS vendor,
                   quantity_sold IS NOT NULL AND vendor_id IS NOT NULL AS came_complete
            FROM sales_landing s JOIN today USING (arrival_date)
            LEFT JOIN (
                SELECT sale_id, max(quantity_sold) AS known_quantity, max(vendor_id) AS known_vendor
                FROM ledger GROUP BY 1
            ) h ON h.sale_id = s.sale_id
        ),
        sent AS (
            SELECT sale_id, arrival_date AS sent_on,
                   CASE WHEN bool_or(came_complete) THEN 'released'
                        WHEN bool_or(quantity IS NOT NULL AND vendor IS NOT NULL) THEN 'repaired'
                        ELSE 'replaced' END AS ending
            FROM filled GROUP BY 1, 2
        )
        SELECT step, 'open', sale_id, product_id, quantity, vendor,
               CASE WHEN quantity IS NULL THEN 'Qty_Sold Missing' ELSE 'Vendor_ID Missing' END,
               arrival_date, NULL
        FROM filled WHERE quantity IS NULL OR vendor IS NULL
        UNION ALL
        SELECT t.step, coalesce(ending, 'open'), l.sale_id, product_id, quantity_sold, vendor_id,
               hold_reason, held_from, sent_on
        FROM ledger l LEFT JOIN sent ON sent.sale_id = l.sale_id, today t
        UNION ALL
        SELECT step, 'marker', NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM today
    )
)
SELECT sale_id, product_id, quantity_sold, vendor_id, hold_reason, held_from, ended_on, outcome,
       (ended_on - held_from)::INT AS days_held
FROM runs
WHERE ended_on IS NOT NULL OR (outcome = 'open' AND step = (SELECT count(*) FROM run_days))
