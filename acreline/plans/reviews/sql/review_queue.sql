-- uses: review_deadlines, incomplete_tracts
SELECT
    row_number() OVER (ORDER BY ooc_review_date, category, parcel_number) AS queue_position,
    category, parcel_number, earliest_well, ooc_review_date,
    (ooc_review_date - DATE '2023-06-01')::INTEGER AS days_left,
    tract_id AS incomplete_tract_id
FROM review_deadlines
LEFT JOIN incomplete_tracts ON gis_link = parcel_number
