SELECT line, arrival_date,
       CASE WHEN len(f) < 7 THEN 'too_few_fields'
            WHEN len(f) > 7 THEN 'too_many_fields'
            WHEN f[3] IS NOT NULL AND quantity_sold IS NULL THEN 'bad_quantity'
            WHEN f[5] IS NOT NULL AND sale_date IS NULL THEN 'bad_date'
            WHEN f[6] IS NOT NULL AND sale_amount IS NULL THEN 'bad_amount' END AS fault
FROM parsed_lines
WHERE fault IS NOT NULL
