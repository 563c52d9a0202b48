-- uses: price_book
SELECT
    year(date_ordered)::INTEGER AS order_year,
    o.state,
    o.county,
    kind AS order_type,
    count(*) AS order_count,
    avg(title_cost::DOUBLE) AS mean_cost,
    min([suto_cost, suab_cost, upgrade_cost, targeted_scope][slot]) AS forecast_price,
    mean_cost / nullif(forecast_price, 0) AS cost_ratio
FROM title_orders o
JOIN (VALUES
    ('Standup Title Opinion', 1), ('Standup Abstract', 2), ('Upgrade', 3), ('Targeted Scope Abstract', 4)
) AS kinds (kind, slot) ON rtrim(o.order_type, ' ') ILIKE kind
LEFT JOIN price_book b ON b.plan_year = year(date_ordered) AND b.state = o.state AND b.county = o.county
WHERE date_ordered IS NOT NULL AND title_cost > 0
GROUP BY order_year, o.state, o.county, kind
