-- uses: budget_rows
SELECT
    (4 - grouping(business_plan_year) - grouping(state) - grouping(county))::INTEGER AS detail_level,
    budget_type, business_plan_year, state, county,
    count(*) AS parcel_count,
    count(*) FILTER (title_order_action <> 'No Title Needed') AS parcels_to_order,
    sum(coalesce(projected_costs, 0))::DECIMAL(28, 2) AS projected_costs,
    sum(coalesce(in_flight_costs, 0))::DECIMAL(28, 2) AS in_flight_costs,
    sum(coalesce(paid_title_costs, 0))::DECIMAL(28, 2) AS paid_title_costs,
    sum(coalesce(consolidated_costs, 0))::DECIMAL(28, 2) AS consolidated_costs,
    sum(heirship_cost)::DECIMAL(28, 2) AS heirship_cost
FROM budget_rows
GROUP BY budget_type, ROLLUP (business_plan_year, state, county)
