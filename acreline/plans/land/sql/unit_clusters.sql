WITH RECURSIVE land AS (
    SELECT DISTINCT unit_uid, split_part(gis_link, '_', 1) AS parcel FROM unit_parcels WHERE unit_uid IS NOT NULL
),
ties AS (
    SELECT unit_uid, 'parcel ' || parcel AS tie FROM land
    UNION
    SELECT unit_uid, 'well ' || well_uid
    FROM well_intersects
    WHERE rtrim(layer, ' ') ILIKE 'unit' AND intersect_length > 25 AND unit_uid IN (SELECT unit_uid FROM land)
),
links AS (SELECT DISTINCT a.unit_uid AS here, b.unit_uid AS there FROM ties a JOIN ties b USING (tie)),
reach (unit_uid, other) AS (
    SELECT unit_uid, unit_uid FROM land
    UNION
    SELECT unit_uid, there FROM reach JOIN links ON here = other
),
clusters AS (SELECT unit_uid, min(other) AS cluster_id FROM reach GROUP BY unit_uid),
sizes AS (
    SELECT cluster_id, count(DISTINCT unit_uid) AS cluster_units, count(DISTINCT parcel) AS cluster_parcels
    FROM clusters
    JOIN land USING (unit_uid)
    GROUP BY cluster_id
)
SELECT * FROM clusters JOIN sizes USING (cluster_id)
