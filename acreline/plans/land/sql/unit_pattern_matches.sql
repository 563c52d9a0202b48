SELECT unit_pattern, unit_uid, unit_pattern = unit_uid AS is_equal, well_count, parcel_count
FROM (
    SELECT unit_uid AS unit_pattern, count(DISTINCT well_uid) AS well_count
    FROM well_intersects
    WHERE rtrim(layer, ' ') ILIKE 'unit'
    GROUP BY unit_uid
)
JOIN (SELECT unit_uid, count(DISTINCT gis_link) AS parcel_count FROM unit_parcels GROUP BY unit_uid)
    ON lower(unit_uid) LIKE lower(unit_pattern)
