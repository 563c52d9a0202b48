SELECT
    well_uid,
    gis_link,
    CASE lower(rtrim(well_stage, ' '))
        WHEN 'lateral' THEN 'Wellbore' WHEN 'swing' THEN 'Air Curve' ELSE 'Non-wellbore'
    END AS wellbore_status
FROM well_intersects
WHERE rtrim(layer, ' ') ILIKE 'parcel'
    AND well_stage NOT ILIKE '%abandoned%'
    AND well_uid IS NOT NULL
    AND gis_link IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY well_uid, gis_link ORDER BY lower(rtrim(well_stage, ' '))) = 1
