SELECT
    tract_id,
    kind AS record_type,
    tract_name,
    count(*) AS right_count,
    count(DISTINCT owner_id) AS owner_count,
    sum(coalesce(interest, 0))::DECIMAL(28, 8) AS total_interest,
    CASE
        WHEN count(interest) < count(*) THEN 'unknown'
        WHEN total_interest < 0.9999 THEN 'short'
        WHEN total_interest > 1.0001 THEN 'over'
        ELSE 'balanced'
    END AS balance
FROM (SELECT DISTINCT * FROM ownership_rights) r
JOIN (VALUES ('Mineral'), ('WI')) AS kinds (kind) ON lower(kind) = lower(rtrim(r.record_type, ' '))
LEFT JOIN tracts USING (tract_id)
WHERE unit_formation = 1 AND tract_id IS NOT NULL
GROUP BY tract_id, kind, tract_name
