SELECT
    unit_name,
    count(gis_link) AS total_tracts,
    count(*) FILTER (gross_acre < 3) AS under_three_tracts,
    (20000 * under_three_tracts + total_tracts) // nullif(2 * total_tracts, 0) / 100 AS percent_under_three,
    if(total_tracts > 100 AND percent_under_three > 80, 'True', 'False') AS qsuto_no_order
FROM unit_parcels
GROUP BY unit_name
