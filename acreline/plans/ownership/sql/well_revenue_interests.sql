-- uses: ownership_detail, unit_pieces, eligible_unit_parcels
WITH holdings AS (
    SELECT DISTINCT right_id, tract_id, gis_link, owner_id, owner_type, interest, suspense_recommended,
        if(owner_type = 'WI Owner', 1 - lease_burdens, royalty_rate) AS rate
    FROM ownership_detail
    WHERE owner_type IN ('Royalty Owner', 'WI Owner') AND interest > 0 AND interest <= 1
), bores AS (
    SELECT well_uid, unit_uid, max(intersect_length)::DOUBLE AS feet
    FROM well_intersects
    SEMI JOIN (FROM eligible_unit_parcels WHERE category = 'TIL') USING (well_uid, unit_uid)
    WHERE lower(rtrim(layer, ' ')) = 'unit'
    GROUP BY ALL
), payments AS (
    SELECT *, of_well * of_unit / tract_count * interest::DOUBLE * coalesce(rate, 0)::DOUBLE AS payment
    FROM (SELECT *, feet / sum(feet) OVER (PARTITION BY well_uid) AS of_well FROM bores)
    JOIN (
        SELECT *, coalesce(acres::DOUBLE / nullif(sum(acres) OVER (PARTITION BY unit_uid), 0)::DOUBLE, 0) AS of_unit
        FROM unit_pieces
    ) USING (unit_uid)
    JOIN (SELECT gis_link, count(DISTINCT tract_id) AS tract_count FROM holdings GROUP BY ALL) USING (gis_link)
    JOIN holdings USING (gis_link)
)
SELECT
    well_uid, owner_id, owner_type,
    count(DISTINCT right_id) AS right_count,
    count(DISTINCT right_id) FILTER (rate IS NULL) AS unrated_rights,
    sum(payment) AS revenue_interest,
    coalesce(sum(payment) FILTER (upper(rtrim(suspense_recommended, ' ')) = 'TRUE'), 0) AS suspended_interest
FROM payments
GROUP BY well_uid, owner_id, owner_type
