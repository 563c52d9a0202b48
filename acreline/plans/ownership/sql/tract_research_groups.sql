-- uses: tract_links
WITH RECURSIVE links AS (
    SELECT DISTINCT a.tract_id AS here, b.tract_id AS there FROM tract_links a JOIN tract_links b USING (parcel_id)
),
reach (tract_id, other) AS (
    SELECT tract_id, tract_id FROM tracts
    UNION
    SELECT tract_id, there FROM reach JOIN links ON here = other
),
members AS (SELECT tract_id, min(other) AS group_id FROM reach GROUP BY tract_id)
SELECT
    tract_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_tracts,
    (SELECT count(DISTINCT parcel_id) FROM members JOIN tract_links USING (tract_id) WHERE group_id = m.group_id)
        AS group_parcels,
    (SELECT count(DISTINCT right_id) FROM members JOIN ownership_rights USING (tract_id) WHERE group_id = m.group_id)
        AS group_rights
FROM members m
