-- Every combination of a crossing, a pending lateral and a unit parcel, under each category that covers it.
SELECT category, well_uid, w.well_name, unit_uid, u.gis_link, unit_name, percent_in_unit, intersect_acreage
FROM well_intersects
JOIN wells w USING (well_uid)
JOIN unit_parcels u USING (unit_uid)
JOIN (VALUES ('TIL'), ('WBCO'), ('Budget')) AS categories (category)
    ON (category = 'Budget' OR lower(rtrim(well_status, ' ')) <> '0_tentative')
    AND (category = 'TIL' OR unit_status NOT ILIKE '%producing%')
WHERE rtrim(layer, ' ') ILIKE 'unit'
    AND intersect_length > 25
    AND rtrim(w.well_stage, ' ') ILIKE 'lateral'
    AND u.gis_link IS NOT NULL
    AND lower(rtrim(well_status, ' ')) NOT IN (
        '6_frac completed', '7_producing', '8_temporary abandoned', '9_abandoned', '10_long term shut-in'
    )
