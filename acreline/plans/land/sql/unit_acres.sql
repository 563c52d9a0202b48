-- uses: well_unit_parcels
SELECT
    well_uid,
    gis_link,
    string_agg(unit_name, ',' ORDER BY unit_name) AS units,
    (100 * sum(percent_in_unit))::DOUBLE AS percent_in_unit,
    sum(intersect_acreage)::DOUBLE AS intersect_acreage
FROM well_unit_parcels
WHERE category = 'Budget'
GROUP BY well_uid, gis_link
