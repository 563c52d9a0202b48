-- uses: title_actions, budget_prices, best_title
SELECT
    parcel_number,
    budget_type,
    action_price,
    if(covered, standing, 'Projected') AS cost_type,
    if(standing = 'Projected', action_price, 0) AS projected_costs,
    if(covered AND standing = 'In-flight', estimated_title_cost, 0) AS in_flight_costs,
    if(covered AND standing = 'Incurred', actual_title_cost, 0) AS paid_title_costs,
    if(standing = 'Projected', action_price, coalesce(actual_title_cost, estimated_title_cost, action_price))
        AS consolidated_costs
FROM (
    SELECT
        *,
        title_order_action = 'No Title Needed' AS covered,
        coalesce(cost_state, 'Projected') AS standing,
        CASE title_order_action
            WHEN 'No Title Needed' THEN 0
            WHEN 'Upgrade Abstract to Opinion' THEN lbf_upgrade_cost
            WHEN 'Order Standup Opinion' THEN lbf_suto_cost
            WHEN 'Order Standup Abstract' THEN lbf_suab_cost
            ELSE lbf_targeted_scope
        END AS action_price
    FROM title_actions
    JOIN budget_prices USING (parcel_number, budget_type)
    LEFT JOIN best_title USING (parcel_number)
)
