-- uses: ownership_detail
WITH holdings AS (
    SELECT DISTINCT right_id, parcel_id, state, county, owner_id, owner_name, net_acreage
    FROM ownership_detail
    WHERE owner_type = 'Mineral Owner'
        AND owner_id IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL AND net_acreage IS NOT NULL
),
owners AS (
    SELECT
        state, county, owner_id,
        first(owner_name ORDER BY uses DESC, owner_name) AS owner_name,
        round(sum(net_acreage), 6)::DECIMAL(28, 6) AS net_acres,
        count(DISTINCT parcel_id) AS parcel_count
    FROM (SELECT *, count(owner_name) OVER (PARTITION BY state, county, owner_id, owner_name) AS uses FROM holdings)
    GROUP BY state, county, owner_id
)
SELECT
    state, county,
    row_number() OVER (PARTITION BY state, county ORDER BY net_acres DESC, owner_id)::INTEGER AS owner_rank,
    owner_id, owner_name, net_acres, parcel_count
FROM owners
QUALIFY owner_rank <= 10
