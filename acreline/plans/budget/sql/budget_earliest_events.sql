-- uses: budget_footprint
SELECT
    parcel_number,
    dev.start_date AS earliest_dev_date,
    dev.dev_run AS earliest_devrun,
    dev.well_name AS earliest_well,
    bore.start_date AS earliest_wellbore_date,
    bore.dev_run AS earliest_wb_devrun,
    bore.well_name AS earliest_wb_well,
    draft.sandbox_start AS earliest_sandbox_dev_date,
    draft.dev_run AS earliest_sandbox_devrun,
    draft.well_name AS earliest_sandbox_well,
    draft_bore.sandbox_start AS earliest_sandbox_wellbore_date,
    draft_bore.dev_run AS earliest_sandbox_wb_devrun,
    draft_bore.well_name AS earliest_sandbox_wb_well
FROM (
    SELECT
        parcel_number,
        first(f ORDER BY start_date, well_name, dev_run) FILTER (start_date IS NOT NULL) AS dev,
        first(f ORDER BY start_date NULLS FIRST, well_name, dev_run) FILTER (wellbore_status = 'Wellbore') AS bore,
        first(f ORDER BY sandbox_start, well_name, dev_run) FILTER (sandbox_start IS NOT NULL) AS draft,
        first(f ORDER BY sandbox_start NULLS FIRST, well_name, dev_run) FILTER (wellbore_status = 'Wellbore')
            AS draft_bore
    FROM budget_footprint f
    GROUP BY parcel_number
)
