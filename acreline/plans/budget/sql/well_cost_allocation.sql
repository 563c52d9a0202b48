-- uses: budget_footprint, title_costs
SELECT
    well_uid,
    budget_type,
    count(*) AS parcel_count,
    count(*) FILTER (sharers = 1) AS sole_parcels,
    sum(coalesce(consolidated_costs, 0)::DOUBLE / sharers) AS allocated_cost
FROM (
    SELECT well_uid, parcel_number, count(*) OVER (PARTITION BY parcel_number) AS sharers
    FROM budget_footprint
    GROUP BY well_uid, parcel_number
)
JOIN title_costs USING (parcel_number)
GROUP BY well_uid, budget_type
