-- uses: county_codes
SELECT
    gis_link,
    split_part(gis_link, '_', 1) AS base_parcel,
    CASE left(gis_link, 3) WHEN '42-' THEN 'PA' WHEN '54-' THEN 'WV' WHEN '39-' THEN 'OH' END AS state,
    county,
    EXISTS (FROM parcels p WHERE p.gis_link = n.gis_link) AS has_record
FROM (
    SELECT gis_link FROM well_intersects
    UNION SELECT gis_link FROM unit_parcels
    UNION SELECT gis_link FROM parcels
) n
LEFT JOIN county_codes ON starts_with(gis_link, prefix)
WHERE gis_link IS NOT NULL
