-- uses: ownership_detail, unit_pieces
SELECT
    unit_uid,
    owner_id,
    count(DISTINCT right_id) AS right_count,
    sum(interest::DECIMAL(19, 8) * acres)::DOUBLE AS net_acres,
    net_acres / nullif(min(unit_acres), 0)::DOUBLE AS unit_share
FROM (
    SELECT DISTINCT right_id, gis_link, owner_id, interest
    FROM ownership_detail
    WHERE owner_type = 'Mineral Owner' AND owner_id IS NOT NULL AND interest > 0
)
JOIN (SELECT *, sum(acres) OVER (PARTITION BY unit_uid) AS unit_acres FROM unit_pieces) USING (gis_link)
GROUP BY unit_uid, owner_id
