-- uses: budget_rows
SELECT
    parcel_number, budget_type, order_id, title_tracker_type, cost_state, consolidated_costs, title_order_action,
    action_price
FROM budget_rows
WHERE title_order_action <> 'No Title Needed' AND cost_state IN ('In-flight', 'Incurred')
