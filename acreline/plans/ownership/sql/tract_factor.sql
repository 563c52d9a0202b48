-- (2n + d) // 2d is n / d rounded half up, in whole numbers.
WITH means AS (
    SELECT
        state,
        county,
        count(DISTINCT [tract_name]) AS tract_names,
        sum(coalesce(len(parcel_ids), 0))::BIGINT AS links,
        (200000 * links + tract_names) // (2 * tract_names) AS scaled_mean
    FROM tracts
    WHERE rtrim(tract_status, ' ') ILIKE 'Complete'
    GROUP BY state, county
)
SELECT
    state, county, tract_names, links,
    try_cast(scaled_mean * 0.00001 AS DECIMAL(9, 5)) AS mean_links,
    CASE WHEN mean_links > 0
        THEN try_cast((20000000000 + scaled_mean) // (2 * scaled_mean) * 0.00001 AS DECIMAL(6, 5))
    END AS mt_factor
FROM means
