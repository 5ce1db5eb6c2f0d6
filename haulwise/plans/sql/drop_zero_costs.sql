-- Cost rows except those whose four parts all equal 0 (NULL parts keep a row).
SELECT * FROM costs WHERE NOT COALESCE(fuel_cost = 0 AND toll_cost = 0 AND labour_cost = 0 AND other_cost = 0, false)
