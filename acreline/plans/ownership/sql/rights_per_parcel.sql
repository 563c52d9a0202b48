-- uses: ownership_detail, tract_factor
WITH counts AS (
    SELECT
        category, state, county,
        count(owner_id) AS n,
        count(DISTINCT gis_link) AS p,
        coalesce(min(mt_factor), 0.75)::DECIMAL(6, 5) AS factor
    FROM ownership_detail
    LEFT JOIN tract_factor USING (state, county)
    WHERE gis_link IS NOT NULL AND owner_name IS NOT NULL
    GROUP BY category, state, county
)
SELECT
    category, state, county,
    n AS ownership_rights_count,
    p AS parcel_count,
    try_cast((200000 * n + p) // (2 * p) * 0.00001 AS DECIMAL(8, 5)) AS average_ors_per_parcel,
    factor AS mt_factor,
    try_cast(((factor * 200000)::BIGINT * n + p) // (2 * p) * 0.00001 AS DECIMAL(9, 5))
        AS adjusted_ors_need_per_parcel
FROM counts
