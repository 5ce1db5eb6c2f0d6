-- Every cost row with its total (NULL when any part is NULL).
SELECT *, CAST(fuel_cost + toll_cost + labour_cost + other_cost AS DECIMAL(10,2)) AS total_cost FROM costs
