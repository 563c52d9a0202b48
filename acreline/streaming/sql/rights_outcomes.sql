SELECT DISTINCT
    right_id, r.tract_id, created_at,
    CASE
        WHEN t.tract_id IS NULL THEN 'no tract'
        WHEN owner_id IS NULL THEN 'no owner'
        WHEN interest IS NULL OR interest NOT BETWEEN 0 AND 1 THEN 'bad interest'
        WHEN user_id IS NULL THEN 'unknown creator'
        ELSE 'accepted'
    END AS outcome
FROM ownership_rights r
LEFT JOIN tracts t ON t.tract_id = r.tract_id
LEFT JOIN staff ON user_id = created_by_id
