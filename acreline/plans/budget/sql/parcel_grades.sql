-- uses: budget_footprint, budget_parcels, best_title
SELECT
    parcel_number,
    parcel_acreage,
    (
        SELECT min(CASE wellbore_status WHEN 'Non_Wellbore' THEN 3 WHEN 'Wellbore Buffer' THEN 2 ELSE 1 END)
        FROM budget_footprint f
        WHERE f.parcel_number = p.parcel_number
    ) AS tier,
    CASE
        WHEN kind IN (
            'certified', 'bringdown-certified', 'standup title opinion', 'revision', 'upgrade', 'suto revision'
        ) THEN 1
        WHEN kind IN (
            'standup abstract', 'abstract', 'bringdown-abstract', 'targeted scope revision',
            'standup abstract revision'
        ) THEN 2
        WHEN kind IN ('targeted scope abstract', 'limited scope-abstract', 'quarter - suto') THEN 3
        ELSE 4
    END AS title_rank_available,
    if(parcel_number IN (SELECT gis_link FROM agreements WHERE rtrim(health_flag, ' ') ILIKE 'Y'), 'Yes', 'No')
        AS in_all_purpose_table
FROM budget_parcels p
LEFT JOIN (SELECT parcel_number, lower(rtrim(title_tracker_type, ' ')) AS kind FROM best_title) USING (parcel_number)
