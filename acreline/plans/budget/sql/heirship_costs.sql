-- uses: budget_footprint, county_codes, parcel_workflow_status
WITH rates (county, rate) AS (VALUES
    ('Allegheny', 0.002), ('Fayette', 0.005), ('Greene', 0.009), ('Marion', 0.063), ('Marshall', 0.009),
    ('Washington', 0.005), ('Wetzel', 0.143)
)
SELECT
    parcel_number,
    if(title_workflow_rank = 11, 0, 10200 * coalesce(rate, 0.001))::DECIMAL(18, 2) AS heirship_cost,
    (10200 * coalesce(rate, 0.001))::DECIMAL(18, 2) AS heirship_cost_incl_tc
FROM (SELECT DISTINCT parcel_number FROM budget_footprint)
LEFT JOIN county_codes ON starts_with(parcel_number, prefix)
LEFT JOIN rates USING (county)
LEFT JOIN parcel_workflow_status USING (parcel_number)
