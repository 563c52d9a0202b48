-- uses: budget_footprint, budget_rows
SELECT
    dev_run,
    count(DISTINCT well_uid) AS well_count,
    min(start_date) AS first_start,
    count(DISTINCT parcel_number) AS parcel_count,
    count(DISTINCT parcel_number) FILTER (title_workflow_rank = 11) AS complete_parcels,
    count(DISTINCT parcel_number) FILTER (title_order_action <> 'No Title Needed') AS parcels_to_order,
    count(DISTINCT parcel_number)
        FILTER (title_order_action <> 'No Title Needed' AND wellbore_status IN ('Wellbore', 'Aircurve'))
        AS blocking_parcels,
    coalesce(sum(action_price) FILTER (visit = 1), 0)::DECIMAL(28, 2) AS open_price
FROM (SELECT *, row_number() OVER (PARTITION BY dev_run, parcel_number) AS visit FROM budget_footprint)
JOIN budget_rows USING (parcel_number)
WHERE dev_run IS NOT NULL AND budget_type = 'Current (Reduced)'
GROUP BY dev_run
