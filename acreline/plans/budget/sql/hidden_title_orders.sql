-- uses: title_candidates, budget_footprint, best_title
SELECT
    order_id,
    base AS parcel_number,
    c.parcel_number AS filed_under,
    if(base = c.parcel_number, 'void winner', 'split number') AS reason,
    order_type, order_status, title_cost
FROM (SELECT *, split_part(parcel_number, '_', 1) AS base FROM title_candidates) c
WHERE status <> 'title canceled'
    AND base IN (SELECT parcel_number FROM budget_footprint EXCEPT SELECT parcel_number FROM best_title)
