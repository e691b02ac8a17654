WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM valid),
with_product AS (SELECT n.* FROM numbered n JOIN product_list USING (product_id)),
with_vendor AS (SELECT n.* FROM with_product n JOIN vendor_list USING (vendor_id)),
with_rate AS (SELECT n.* FROM with_vendor n JOIN usd_rates ON currency_code = sale_currency),
counts AS (
    SELECT arrival_date, count(*) AS landed,
           (SELECT count(*) FROM numbered x WHERE x.arrival_date = s.arrival_date) AS valid,
           (SELECT count(*) FROM incomplete x WHERE x.arrival_date = s.arrival_date) AS held,
           (SELECT count(*) FROM with_product x WHERE x.arrival_date = s.arrival_date) AS priced,
           (SELECT count(*) FROM with_vendor x WHERE x.arrival_date = s.arrival_date) AS with_vendor,
           (SELECT count(*) FROM with_rate x WHERE x.arrival_date = s.arrival_date) AS reported,
           (SELECT count(DISTINCT row_no) FROM with_rate x WHERE x.arrival_date = s.arrival_date)
               AS survivors
    FROM sales_landing s GROUP BY arrival_date
)
SELECT * EXCLUDE (survivors), valid - survivors AS dropped, reported - survivors AS multiplied
FROM counts
