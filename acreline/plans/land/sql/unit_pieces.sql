SELECT unit_uid, gis_link, coalesce(max(intersect_acreage), 0) AS acres
FROM unit_parcels
WHERE unit_uid IS NOT NULL AND gis_link IS NOT NULL
GROUP BY unit_uid, gis_link
