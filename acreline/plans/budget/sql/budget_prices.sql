-- uses: budget_earliest_events, county_codes, price_book
WITH placed AS (
    SELECT
        e.*,
        CASE left(parcel_number, 3) WHEN '42-' THEN 'PA' WHEN '54-' THEN 'WV' WHEN '39-' THEN 'OH' END AS state,
        county
    FROM (
        SELECT *, unnest(['Current (Reduced)', 'Ideal', 'Medium', 'Medium Low']) AS budget_type
        FROM budget_earliest_events
    ) e
    LEFT JOIN county_codes
        ON starts_with(parcel_number, prefix)
        AND (budget_type = 'Current (Reduced)' OR county NOT IN ('Tyler', 'Monroe'))
)
SELECT
    parcel_number, budget_type, p.state, p.county,
    live.upgrade_cost AS lbf_upgrade_cost,
    live.suto_cost AS lbf_suto_cost,
    live.suab_cost AS lbf_suab_cost,
    live.targeted_scope AS lbf_targeted_scope,
    draft.upgrade_cost AS sandbox_lbf_upgrade_cost,
    draft.suto_cost AS sandbox_lbf_suto_cost,
    draft.suab_cost AS sandbox_lbf_suab_cost,
    draft.targeted_scope AS sandbox_lbf_targeted_scope
FROM placed p
LEFT JOIN price_book live
    ON live.state = p.state AND live.county = p.county AND live.plan_year = year(earliest_dev_date)
LEFT JOIN price_book draft
    ON draft.state = p.state AND draft.county = p.county AND draft.plan_year = year(earliest_sandbox_dev_date)
