-- uses: tract_links
WITH reached AS (
    FROM tract_links JOIN parcels USING (parcel_id) WHERE rtrim(tract_name, ' ') NOT ILIKE '%apportionment'
),
kinds AS (SELECT unnest(['Mineral', 'Royalty', 'WI', 'NPRI', 'Surface', 'ORRI', 'Coal']) AS kind)
SELECT
    if(kind IN ('Mineral', 'WI'), 'WBCO', 'TIL') AS category,
    right_id, r.tract_id, parcel_id, gis_link, state, county,
    coalesce(post_drilling_acreage, gross_acreage) AS parcel_acreage,
    owner_id, owner_name,
    kind || ' Owner' AS owner_type,
    interest,
    (interest::DECIMAL(19, 8) * parcel_acreage)::DECIMAL(37, 16) AS net_acreage,
    royalty_rate, lease_burdens, wi_status, right_status, suspense_recommended, comments, created_at
FROM ownership_rights r
LEFT JOIN reached ON reached.tract_id = if(unit_formation = 1, r.tract_id, NULL)
LEFT JOIN kinds ON lower(kind) = lower(rtrim(record_type, ' '))
WHERE record_type IS NOT NULL
