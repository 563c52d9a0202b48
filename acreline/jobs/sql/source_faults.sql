WITH well_ids AS (SELECT well_uid FROM wells WHERE well_uid IS NOT NULL),
numbers AS (SELECT gis_link FROM parcels WHERE gis_link IS NOT NULL),
broken_tracts AS (
    SELECT tract_id
    FROM (SELECT tract_id, unnest(parcel_ids) AS parcel_id FROM tracts)
    ANTI JOIN parcels USING (parcel_id)
    WHERE parcel_id IS NOT NULL
),
checked (table_name, whole_row, null_key, orphan, link) AS (
    SELECT 'wells', to_json(t), well_uid IS NULL, false, NULL FROM wells t
    UNION ALL
    SELECT 'well_intersects', to_json(t), well_uid IS NULL, well_uid NOT NULL AND well_uid NOT IN (FROM well_ids),
        gis_link
    FROM well_intersects t
    UNION ALL
    SELECT 'unit_parcels', to_json(t), unit_uid IS NULL, gis_link NOT NULL AND gis_link NOT IN (FROM numbers),
        gis_link
    FROM unit_parcels t
    UNION ALL
    SELECT 'milestones', to_json(t), well_uid IS NULL, well_uid NOT NULL AND well_uid NOT IN (FROM well_ids), NULL
    FROM milestones t
    UNION ALL
    SELECT 'parcels', to_json(t), parcel_id IS NULL, false, gis_link FROM parcels t
    UNION ALL
    SELECT 'tracts', to_json(t), tract_id IS NULL, tract_id IN (FROM broken_tracts), NULL FROM tracts t
    UNION ALL
    SELECT 'ownership_rights', to_json(t), right_id IS NULL,
        tract_id NOT NULL AND tract_id NOT IN (SELECT tract_id FROM tracts), NULL
    FROM ownership_rights t
    UNION ALL
    SELECT 'title_orders', to_json(t), order_id IS NULL, false, gis_link FROM title_orders t
    UNION ALL
    SELECT 'parcel_workflow', to_json(t), workflow_id IS NULL, gis_link NOT NULL AND gis_link NOT IN (FROM numbers),
        gis_link
    FROM parcel_workflow t
    UNION ALL
    SELECT 'agreements', to_json(t), agreement_number IS NULL, false, gis_link FROM agreements t
    UNION ALL
    SELECT 'staff', to_json(t), user_id IS NULL, reports_to_id NOT IN (SELECT user_id FROM staff), NULL
    FROM staff t
    UNION ALL
    SELECT 'cost_forecasts', to_json(t), forecast_id IS NULL, false, NULL FROM cost_forecasts t
)
SELECT
    table_name,
    count(whole_row) AS row_count,
    count(*) FILTER (null_key) AS null_keys,
    row_count - count(DISTINCT whole_row::VARCHAR) AS repeated_rows,
    count(*) FILTER (orphan) AS orphans,
    count(*) FILTER (NOT regexp_matches(link, '^[0-9]{2}-[0-9]{3}-')) AS bad_links
FROM unnest([
    'wells', 'well_intersects', 'unit_parcels', 'milestones', 'parcels', 'tracts', 'ownership_rights',
    'title_orders', 'parcel_workflow', 'agreements', 'staff', 'cost_forecasts'
]) AS names (table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
