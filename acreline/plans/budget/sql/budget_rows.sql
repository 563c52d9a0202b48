-- uses: title_actions, budget_prices, title_costs, budget_parcels, budget_earliest_events, parcel_grades
-- uses: budget_timing, heirship_costs, best_title, parcel_workflow_status
-- Everything known about a parcel under each of the four policies.
SELECT *
FROM title_actions
JOIN budget_prices USING (parcel_number, budget_type)
JOIN title_costs USING (parcel_number, budget_type)
JOIN budget_parcels USING (parcel_number)
JOIN budget_earliest_events USING (parcel_number)
JOIN (SELECT * EXCLUDE (parcel_acreage) FROM parcel_grades) USING (parcel_number)
JOIN budget_timing USING (parcel_number)
JOIN heirship_costs USING (parcel_number)
LEFT JOIN best_title USING (parcel_number)
LEFT JOIN parcel_workflow_status USING (parcel_number)
