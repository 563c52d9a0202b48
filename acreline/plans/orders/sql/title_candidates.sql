-- uses: title_order_ledger
SELECT *, lower(rtrim(order_status, ' ')) AS status
FROM title_orders
JOIN title_order_ledger USING (order_id)
WHERE lower(rtrim(order_type, ' ')) NOT IN ('coal title', 'surface title') AND parcel_number IS NOT NULL
