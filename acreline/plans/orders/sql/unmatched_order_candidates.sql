-- uses: title_order_ledger
WITH known AS (
    SELECT gis_link AS candidate FROM parcels UNION SELECT split_part(gis_link, '_', 1) FROM parcels
),
unmatched AS (FROM title_order_ledger ANTI JOIN known ON candidate = parcel_number WHERE repaired),
-- levenshtein counts bytes, so it can only narrow the search; the edit itself is checked on characters.
near AS MATERIALIZED (
    SELECT order_id, parcel_number AS typed, candidate
    FROM unmatched
    JOIN known ON left(candidate, 7) = left(parcel_number, 7)
    WHERE NOT contains(candidate, '_') AND levenshtein(candidate, parcel_number) <= 4
),
one_edit AS (
    FROM near
    WHERE list_bool_or([
        typed[:i - 1] = candidate[:i - 1]
        AND (typed[i + 1:] IN (candidate[i + 1:], candidate[i:]) OR typed[i:] = candidate[i + 1:])
        FOR i IN generate_series(8, length(typed) + 1)
    ])
)
SELECT order_id, parcel_number, candidate, count(candidate) OVER (PARTITION BY order_id) AS candidate_count
FROM unmatched
LEFT JOIN one_edit USING (order_id)
