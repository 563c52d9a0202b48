-- uses: eligible_unit_parcels
WITH candidates AS (
    SELECT
        well_uid, gis_link, well_name,
        CASE lower(rtrim(layer, ' '))
            WHEN 'parcel' THEN list_position(['lateral', 'swing'], lower(rtrim(well_stage, ' ')))
            WHEN 'buffer' THEN 3
        END AS place
    FROM well_intersects
    UNION ALL
    SELECT well_uid, gis_link, well_name, 4 FROM eligible_unit_parcels WHERE category = 'Budget'
),
drilling AS (
    SELECT
        well_uid,
        min(start_date) FILTER (rtrim(schedule_name, ' ') ILIKE 'production') AS start_date,
        min(start_date) FILTER (rtrim(schedule_name, ' ') ILIKE 'sandbox') AS sandbox_start
    FROM milestones
    WHERE lower(rtrim(milestone, ' ')) = 'horizontal_drilling'
    GROUP BY well_uid
)
SELECT
    well_uid,
    gis_link,
    split_part(gis_link, '_', 1) AS parcel_number,
    well_name,
    ['Wellbore', 'Aircurve', 'Wellbore Buffer', 'Non_Wellbore'][place] AS wellbore_status,
    start_date,
    sandbox_start,
    (SELECT min(dev_run) FROM wells w WHERE w.well_name = c.well_name) AS dev_run
FROM candidates c
JOIN drilling USING (well_uid)
WHERE place IS NOT NULL AND gis_link IS NOT NULL AND coalesce(start_date, sandbox_start) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY well_uid, gis_link ORDER BY place, well_name NULLS LAST) = 1
