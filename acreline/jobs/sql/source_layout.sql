WITH numbered AS (
    SELECT 'well_intersects' AS table_name, if(lower(rtrim(layer, ' ')) <> 'unit', gis_link, NULL) AS gis_link
    FROM well_intersects
    UNION ALL SELECT 'unit_parcels', gis_link FROM unit_parcels
    UNION ALL SELECT 'parcels', gis_link FROM parcels
    UNION ALL SELECT 'title_orders', gis_link FROM title_orders
    UNION ALL SELECT 'parcel_workflow', gis_link FROM parcel_workflow
    UNION ALL SELECT 'agreements', gis_link FROM agreements
), parts AS (
    SELECT table_name, if(regexp_matches(gis_link, '^[0-9]{2}-[0-9]{3}'), left(gis_link, 6), 'shared') AS part
    FROM numbered
    UNION ALL SELECT 'ownership_rights',
        if(tract_id IS NULL OR 16 * count(*) OVER (PARTITION BY tract_id) > count(*) OVER (), 'loose', 'bucketed')
    FROM ownership_rights
    UNION ALL SELECT 'tracts', 'bucketed' FROM tracts
    UNION ALL SELECT 'wells', 'whole' FROM wells
    UNION ALL SELECT 'milestones', 'whole' FROM milestones
    UNION ALL SELECT 'staff', 'whole' FROM staff
    UNION ALL SELECT 'cost_forecasts', 'whole' FROM cost_forecasts
)
SELECT table_name, part, count(*) AS row_count FROM parts GROUP BY ALL
