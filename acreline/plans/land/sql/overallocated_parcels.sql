SELECT
    gis_link,
    count(*) AS unit_count,
    sum(share)::DECIMAL(28, 8) AS total_share,
    string_agg(unit_uid, ',' ORDER BY unit_uid) AS unit_uids
FROM (SELECT gis_link, unit_uid, max(percent_in_unit) AS share FROM unit_parcels GROUP BY ALL)
WHERE gis_link IS NOT NULL AND unit_uid IS NOT NULL AND share IS NOT NULL
GROUP BY gis_link
HAVING unit_count >= 2 AND total_share > 1.0001
