-- uses: eligible_unit_parcels, wellbore_crossings, review_events
SELECT DISTINCT
    category, well_uid, well_name, gis_link,
    if(contains(gis_link, '_'), left(rtrim(gis_link, ' '), -2), gis_link) AS parcel_number,
    coalesce(wellbore_status, 'Non-wellbore') AS wellbore_status,
    start_date, dev_run, dev_run_start
FROM eligible_unit_parcels
JOIN review_events USING (category, well_uid)
LEFT JOIN wellbore_crossings USING (well_uid, gis_link)
