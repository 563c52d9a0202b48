SELECT
    plan_year, state, county,
    min(unit_cost) FILTER (product = 'order suto') AS suto_cost,
    min(unit_cost) FILTER (product = 'order suab') AS suab_cost,
    min(unit_cost) FILTER (product = 'convert to suto') AS upgrade_cost,
    min(unit_cost) FILTER (product = 'order targeted scope') AS targeted_scope
FROM (SELECT *, lower(rtrim(plan_action, ' ')) AS product FROM cost_forecasts)
WHERE rtrim(forecast_status, ' ') ILIKE 'Active'
    AND product IN ('order suto', 'order suab', 'convert to suto', 'order targeted scope')
    AND plan_year IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL
GROUP BY plan_year, state, county
