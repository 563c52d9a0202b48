SELECT tract_id, tract_name, unnest(parcel_ids) AS parcel_id FROM tracts
