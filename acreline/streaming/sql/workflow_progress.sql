-- uses: parcel_workflow_status
SELECT s.*, count(*) AS row_count, max(modified_at) AS last_modified_at
FROM parcel_workflow_status s
JOIN parcel_workflow ON split_part(gis_link, '_', 1) = parcel_number
GROUP BY ALL
