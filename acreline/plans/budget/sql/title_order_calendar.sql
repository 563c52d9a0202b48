-- uses: title_actions, review_deadlines, county_codes
WITH past AS (
    SELECT
        CASE lower(rtrim(order_type, ' '))
            WHEN 'upgrade' THEN 'Upgrade Abstract to Opinion'
            WHEN 'standup title opinion' THEN 'Order Standup Opinion'
            WHEN 'standup abstract' THEN 'Order Standup Abstract'
            WHEN 'targeted scope abstract' THEN 'Order Targeted Scope Abstract'
        END AS title_order_action,
        state, county, date_received - date_ordered AS days
    FROM title_orders
    WHERE date_received >= date_ordered
), in_county AS (
    SELECT title_order_action, state, county, list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS county_days
    FROM past GROUP BY 1, 2, 3
), anywhere AS (
    SELECT title_order_action, list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS usual_days FROM past GROUP BY 1
), first_reviews AS (
    SELECT split_part(parcel_number, '_', 1) AS parcel_number, min(ooc_review_date) AS needed_by
    FROM review_deadlines GROUP BY 1
), needed AS (
    SELECT
        parcel_number,
        CASE left(parcel_number, 3) WHEN '42-' THEN 'PA' WHEN '54-' THEN 'WV' WHEN '39-' THEN 'OH' END AS state,
        county,
        title_order_action
    FROM title_actions LEFT JOIN county_codes ON starts_with(parcel_number, prefix)
    WHERE budget_type = 'Current (Reduced)' AND title_order_action <> 'No Title Needed'
)
SELECT
    parcel_number, state, county, title_order_action, needed_by,
    coalesce(county_days, usual_days)::INTEGER AS lead_days,
    needed_by - lead_days AS order_by_date,
    (order_by_date - DATE '2023-06-01')::INTEGER AS days_left
FROM needed
LEFT JOIN first_reviews USING (parcel_number)
LEFT JOIN in_county USING (title_order_action, state, county)
LEFT JOIN anywhere USING (title_order_action)
