-- uses: review_footprint
SELECT
    category,
    parcel_number,
    sum(acres)::DECIMAL(28, 6) AS parcel_acreage,
    string_agg(gis_link, ',' ORDER BY gis_link) AS unmodified_parcels,
    string_agg(acres::VARCHAR, ',' ORDER BY gis_link, acres) AS split_parcel_acreages
FROM (
    SELECT DISTINCT category, parcel_number, gis_link, round(coalesce(post_drilling_acreage, gross_acreage), 6) AS acres
    FROM review_footprint
    LEFT JOIN parcels USING (gis_link)
)
GROUP BY category, parcel_number
