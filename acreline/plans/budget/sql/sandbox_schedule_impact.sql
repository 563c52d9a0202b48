-- uses: budget_rows
SELECT
    parcel_number, earliest_dev_date, earliest_sandbox_dev_date,
    CASE
        WHEN earliest_sandbox_dev_date < earliest_dev_date THEN 'earlier'
        WHEN earliest_sandbox_dev_date > earliest_dev_date THEN 'later'
        ELSE if(earliest_dev_date IS NULL, 'added', 'dropped')
    END AS schedule_change,
    (earliest_sandbox_dev_date - earliest_dev_date)::INTEGER AS shift_days,
    action_price AS production_price,
    CASE title_order_action
        WHEN 'No Title Needed' THEN 0
        WHEN 'Upgrade Abstract to Opinion' THEN sandbox_lbf_upgrade_cost
        WHEN 'Order Standup Opinion' THEN sandbox_lbf_suto_cost
        WHEN 'Order Standup Abstract' THEN sandbox_lbf_suab_cost
        ELSE sandbox_lbf_targeted_scope
    END AS sandbox_price
FROM budget_rows
WHERE budget_type = 'Current (Reduced)' AND earliest_dev_date IS DISTINCT FROM earliest_sandbox_dev_date
