SELECT sale_id FROM valid JOIN opening_hold USING (sale_id)
