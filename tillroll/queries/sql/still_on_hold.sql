SELECT * FROM opening_hold
WHERE sale_id NOT IN (SELECT sale_id FROM valid JOIN opening_hold USING (sale_id))
