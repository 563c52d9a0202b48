-- uses: title_candidates
WITH placed AS (
    FROM title_candidates WHERE date_ordered IS NOT NULL AND (date_received IS NOT NULL OR status = 'title ordered')
)
SELECT
    later.order_id, parcel_number, later.date_ordered, later.estimated_cost,
    count(*) AS outstanding_orders,
    first(earlier.order_id ORDER BY earlier.date_ordered, earlier.order_id) AS first_outstanding_id
FROM placed later
JOIN placed earlier USING (parcel_number)
WHERE (earlier.date_ordered, earlier.order_id) < (later.date_ordered, later.order_id)
    AND (earlier.date_received IS NULL OR earlier.date_received > later.date_ordered)
GROUP BY later.order_id, parcel_number, later.date_ordered, later.estimated_cost
