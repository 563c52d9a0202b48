SELECT
    split_part(gis_link, '_', 1) AS parcel_number,
    workflow_id,
    workflow_status AS wrp_status,
    if(workflow_status IS NULL, 1, coalesce(1 + list_position([
        'needs inventoried', 'requires analyst evaluation', 'in ordering queue', 'waiting on vendor',
        'waiting on heirship', 'pending review', 'in progress', 'pending gis update', 'review delayed',
        'title complete'
    ], lower(rtrim(workflow_status, ' '))), 12)) AS title_workflow_rank
FROM parcel_workflow
WHERE gis_link IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY parcel_number ORDER BY if(title_workflow_rank = 3, 12, title_workflow_rank) DESC, workflow_id
) = 1
