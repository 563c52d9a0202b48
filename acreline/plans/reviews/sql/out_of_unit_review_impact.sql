-- uses: wellbore_crossings, review_events, review_deadlines
WITH crossed AS (
    SELECT
        category,
        if(contains(gis_link, '_'), left(rtrim(gis_link, ' '), -2), gis_link) AS parcel_number,
        (min(start_date) - if(category = 'TIL', INTERVAL 75 DAY, INTERVAL 2 YEAR))::DATE AS widened_review_date
    FROM wellbore_crossings
    JOIN review_events USING (well_uid)
    JOIN wells USING (well_uid)
    WHERE rtrim(well_stage, ' ') ILIKE 'lateral' AND lower(rtrim(well_status, ' ')) NOT IN (
        '0_tentative', '6_frac completed', '7_producing', '8_temporary abandoned', '9_abandoned', '10_long term shut-in'
    )
    GROUP BY category, parcel_number
)
SELECT
    category, parcel_number, ooc_review_date, widened_review_date,
    (ooc_review_date - widened_review_date)::INTEGER AS days_earlier
FROM crossed
LEFT JOIN review_deadlines USING (category, parcel_number)
WHERE ooc_review_date IS NULL OR days_earlier > 0
