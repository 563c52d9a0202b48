-- uses: parcel_grades, budget_prices
WITH grid AS (
    SELECT *, unnest([false, true]) AS order_unleased
    FROM (SELECT *, unnest([0, 1, 3, 5, 10]) AS other_acres FROM (SELECT unnest([0, 1, 3, 5, 10]) AS wellbore_acres))
),
regraded AS (
    SELECT
        grid.*,
        CASE
            WHEN tier < 3 THEN if(parcel_acreage < wellbore_acres AND left(parcel_number, 2) <> '54', 3, 1)
            WHEN parcel_acreage >= other_acres THEN 2
            ELSE if(order_unleased OR in_all_purpose_table = 'Yes', 3, 4)
        END AS need,
        need < title_rank_available AS ordered,
        if(title_rank_available = 2, lbf_upgrade_cost, [lbf_suto_cost, lbf_suab_cost, lbf_targeted_scope][need])
            AS price
    FROM grid
    LEFT JOIN (FROM parcel_grades JOIN budget_prices USING (parcel_number)) ON budget_type = 'Current (Reduced)'
)
SELECT
    wellbore_acres, other_acres, order_unleased,
    count(*) FILTER (ordered) AS parcels_to_order,
    count(*) FILTER (ordered AND price IS NULL) AS unpriced,
    coalesce(sum(price) FILTER (ordered), 0)::DECIMAL(28, 2) AS total_price
FROM regraded
GROUP BY wellbore_acres, other_acres, order_unleased
