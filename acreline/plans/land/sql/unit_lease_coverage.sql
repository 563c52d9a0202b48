-- uses: unit_pieces
WITH leases AS (SELECT gis_link FROM agreements WHERE rtrim(health_flag, ' ') ILIKE 'Y'),
fees AS (
    SELECT gis_link
    FROM agreements
    WHERE rtrim(agreement_status, ' ') ILIKE 'Active' AND rtrim(agreement_type, ' ') ILIKE 'Fee'
),
covered AS (
    SELECT
        *,
        gis_link IN (FROM leases) OR split_part(gis_link, '_', 1) IN (FROM leases) AS leased,
        gis_link IN (FROM fees) OR split_part(gis_link, '_', 1) IN (FROM fees) AS in_fee
    FROM unit_pieces
)
SELECT
    unit_uid,
    count(*) AS piece_count,
    sum(acres)::DECIMAL(28, 8) AS total_acres,
    count(*) FILTER (leased) AS leased_pieces,
    sum(if(leased, acres, 0))::DECIMAL(28, 8) AS leased_acres,
    sum(if(in_fee, acres, 0))::DECIMAL(28, 8) AS fee_acres,
    leased_acres::DOUBLE / nullif(total_acres, 0)::DOUBLE AS leased_share
FROM covered
GROUP BY unit_uid
