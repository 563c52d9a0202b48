-- uses: county_codes
SELECT
    order_id,
    coalesce(gis_link, prefix || coalesce(parcel_text, '')) AS parcel_number,
    gis_link IS NULL AND prefix IS NOT NULL AS repaired,
    coalesce(date_invoiced, date_received + 45, expected_date + 45, due_date + 45, created_at) AS spend_date,
    CASE
        WHEN status IN ('title received', 'title received (not yet checked in)')
            THEN if(date_invoiced IS NULL AND date_received >= DATE '2022-12-03', 'In-flight', 'Incurred')
        WHEN status = 'title ordered' THEN 'In-flight'
        WHEN status = 'final review complete - limited scope' THEN 'Incurred'
        ELSE 'Projected'
    END AS cost_state
FROM (SELECT *, lower(rtrim(order_status, ' ')) AS status FROM title_orders) o
LEFT JOIN county_codes c
    ON lower(c.county) = lower(rtrim(o.county, ' '))
    AND c.county NOT IN ('Clinton', 'Tyler', 'Monroe')
    AND (c.county NOT IN ('Doddridge', 'Harrison') OR rtrim(o.state, ' ') ILIKE 'WV')
