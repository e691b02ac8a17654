SELECT sale_id, product_id, hold_reason, held_from, released_on,
       (released_on - held_from)::INT AS days_held
FROM holds
