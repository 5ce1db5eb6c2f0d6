-- Cost rows and amounts per currency label as stored.
SELECT currency, count(*) AS cost_rows,
       sum(CAST(fuel_cost + toll_cost + labour_cost + other_cost AS DECIMAL(10,2))) AS total_cost,
       COALESCE(currency = 'EUR', false) AS is_eur
FROM costs GROUP BY currency
