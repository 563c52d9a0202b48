-- uses: wellbore_crossings, eligible_unit_parcels
WITH reviewed AS (FROM eligible_unit_parcels WHERE category = 'TIL')
SELECT
    c.*,
    EXISTS (FROM reviewed r WHERE r.well_uid = c.well_uid) AS well_eligible,
    EXISTS (FROM unit_parcels u WHERE u.gis_link = c.gis_link) AS in_any_unit,
    (
        SELECT min(start_date)
        FROM milestones m
        WHERE m.well_uid = c.well_uid
            AND rtrim(schedule_name, ' ') ILIKE 'production'
            AND lower(rtrim(milestone, ' ')) = 'first_sales'
    ) AS first_sales_date
FROM wellbore_crossings c
ANTI JOIN reviewed USING (well_uid, gis_link)
