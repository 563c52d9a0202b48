-- uses: tract_links
SELECT
    gis_link, tract_id, t.tract_name, t.state, t.county, tract_status,
    count(DISTINCT tract_id) OVER (PARTITION BY gis_link) AS open_tracts
FROM tracts t
JOIN tract_links USING (tract_id)
JOIN parcels USING (parcel_id)
WHERE rtrim(tract_status, ' ') NOT ILIKE 'Complete'
    AND t.tract_name NOT ILIKE '%apportionment%'
    AND gis_link IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gis_link ORDER BY tract_id) = 1
