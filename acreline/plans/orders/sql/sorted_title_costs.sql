-- The full distributions that the sketched cost quantiles are drawn from.
SELECT state, county, lower(rtrim(order_type, ' ')) AS order_type, list(title_cost ORDER BY title_cost) AS costs
FROM title_orders
WHERE order_type IS NOT NULL AND title_cost > 0
GROUP BY ALL
