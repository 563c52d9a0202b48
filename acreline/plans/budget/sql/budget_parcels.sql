-- uses: budget_footprint
WITH names AS (
    SELECT
        parcel_number,
        string_agg(DISTINCT wellbore_status, ',' ORDER BY wellbore_status) AS wellbore_statuses,
        string_agg(DISTINCT well_name, ',' ORDER BY well_name) AS wells,
        string_agg(DISTINCT dev_run, ',' ORDER BY dev_run) AS devruns
    FROM budget_footprint
    GROUP BY parcel_number
),
dates AS (
    SELECT parcel_number, string_agg(start_date::VARCHAR, ',' ORDER BY start_date) AS hz_dates
    FROM (SELECT DISTINCT parcel_number, start_date, sandbox_start FROM budget_footprint)
    GROUP BY parcel_number
),
pieces AS (
    SELECT
        parcel_number,
        sum(acres)::DECIMAL(28, 6) AS parcel_acreage,
        string_agg(gis_link, ',' ORDER BY gis_link) AS unmodified_parcels,
        string_agg(acres::VARCHAR, ',' ORDER BY gis_link, acres) AS split_parcel_acreages
    FROM (
        SELECT DISTINCT parcel_number, gis_link, round(coalesce(post_drilling_acreage, gross_acreage), 6) AS acres
        FROM budget_footprint
        LEFT JOIN parcels USING (gis_link)
    )
    GROUP BY parcel_number
)
SELECT * FROM names JOIN dates USING (parcel_number) JOIN pieces USING (parcel_number)
