-- uses: title_actions, title_costs
WITH priced AS (FROM title_actions JOIN title_costs USING (parcel_number, budget_type))
SELECT
    parcel_number,
    other.budget_type,
    in_force.title_order_action AS current_action,
    other.title_order_action AS other_action,
    in_force.action_price AS current_price,
    other.action_price AS other_price,
    other_price::DECIMAL(27, 2) - current_price AS price_change
FROM priced in_force
JOIN priced other USING (parcel_number)
WHERE in_force.budget_type = 'Current (Reduced)' AND other_action <> current_action
