WITH instants AS (
    SELECT *, [vendor_name, vendor_add_street, vendor_add_city, vendor_add_state, vendor_add_country,
               vendor_add_zip] AS details
    FROM (SELECT * FROM vendor_list UNION ALL SELECT * FROM vendor_updates)
    WHERE vendor_id IS NOT NULL AND vendor_updated_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id, vendor_updated_date
        ORDER BY vendor_name DESC NULLS LAST, vendor_add_street DESC NULLS LAST,
                 vendor_add_city DESC NULLS LAST, vendor_add_state DESC NULLS LAST,
                 vendor_add_country DESC NULLS LAST, vendor_add_zip DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM instants
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY vendor_id ORDER BY vendor_updated_date)
)
SELECT * EXCLUDE (details, vendor_updated_date), vendor_updated_date AS valid_from,
       lead(vendor_updated_date) OVER (PARTITION BY vendor_id ORDER BY vendor_updated_date) AS valid_to
FROM changes
