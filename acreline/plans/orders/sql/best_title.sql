-- uses: title_candidates
SELECT
    parcel_number,
    order_id,
    order_type AS title_tracker_type,
    order_status AS title_tracker_status,
    quality AS title_quality,
    certifier,
    title_cost AS actual_title_cost,
    estimated_cost AS estimated_title_cost,
    spend_date,
    cost_state
FROM title_candidates
QUALIFY status <> 'title canceled' AND row_number() OVER (
    PARTITION BY parcel_number ORDER BY quality[1:1] NULLS FIRST, date_ordered DESC NULLS LAST, order_id
) = 1
