-- The true numbers that the sketched owner counts estimate.
SELECT
    (2 - grouping(state) - grouping(county))::INTEGER AS detail_level,
    state,
    county,
    count(*) AS right_rows,
    count(DISTINCT owner_id) AS owner_count,
    count(DISTINCT tract_id) AS tract_count
FROM ownership_rights
JOIN tracts USING (tract_id)
GROUP BY ROLLUP (state, county)
