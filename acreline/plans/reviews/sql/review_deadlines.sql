-- uses: review_footprint, county_codes
WITH lists AS (
    SELECT
        category,
        parcel_number,
        string_agg(DISTINCT gis_link, ',' ORDER BY gis_link) AS unmodified_parcels,
        string_agg(DISTINCT well_name, ',' ORDER BY well_name) AS wells,
        string_agg(DISTINCT start_date::VARCHAR, ',' ORDER BY start_date::VARCHAR) AS dates,
        repeat(',' || string_agg(DISTINCT dev_run, ',' ORDER BY dev_run), count(DISTINCT wellbore_status))[2:]
            AS devruns
    FROM review_footprint
    GROUP BY category, parcel_number
)
SELECT
    category, parcel_number, state, county, unmodified_parcels, wells, dates, devruns,
    start_date AS earliest_date,
    well_name AS earliest_well,
    dev_run AS earliest_devrun,
    dev_run_start AS earliest_devrun_date,
    (start_date - INTERVAL 3 YEAR)::DATE AS ooc_evaluation_date,
    (start_date - if(category = 'TIL', INTERVAL 75 DAY, INTERVAL 2 YEAR))::DATE AS ooc_review_date,
    (start_date - if(category = 'TIL', INTERVAL 60 DAY, INTERVAL 18 MONTH))::DATE AS short_term_target_review_date
FROM review_footprint
JOIN lists USING (category, parcel_number)
LEFT JOIN county_codes ON starts_with(parcel_number, prefix) AND county NOT IN ('Doddridge', 'Tyler', 'Monroe')
QUALIFY row_number() OVER (
    PARTITION BY category, parcel_number
    ORDER BY start_date, well_name NULLS LAST, dev_run NULLS LAST, dev_run_start NULLS LAST
) = 1
