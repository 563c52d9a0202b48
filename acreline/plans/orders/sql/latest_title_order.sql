-- uses: title_candidates
SELECT parcel_number, order_id, date_ordered, quality, order_type, title_cost
FROM title_candidates
WHERE date_ordered > DATE '2020-01-01'
    AND quality IS NOT NULL
    AND NOT (repaired AND rtrim(county, ' ') ILIKE 'Doddridge')
QUALIFY row_number() OVER (PARTITION BY parcel_number ORDER BY date_ordered DESC, quality, order_id) = 1
