-- uses: title_order_ledger, ownership_detail
SELECT
    base AS parcel_number,
    last_received,
    count(*) AS all_rights,
    count(*) FILTER (created_at::DATE > last_received) AS new_rights,
    min(created_at) FILTER (created_at::DATE > last_received) AS first_new_at
FROM (
    SELECT split_part(parcel_number, '_', 1) AS base, max(date_received) AS last_received
    FROM title_orders
    JOIN title_order_ledger USING (order_id)
    GROUP BY base
)
JOIN (SELECT DISTINCT split_part(gis_link, '_', 1) AS base, right_id, created_at FROM ownership_detail) USING (base)
GROUP BY base, last_received
HAVING new_rights > 0
