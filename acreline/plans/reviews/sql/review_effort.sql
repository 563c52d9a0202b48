-- uses: review_deadlines, rights_per_parcel, analyst_throughput
SELECT
    d.*,
    year(ooc_review_date)::INTEGER AS ooc_review_year,
    ownership_rights_count, average_ors_per_parcel, mt_factor, adjusted_ors_need_per_parcel,
    average_ors_per_person_per_day,
    ((adjusted_ors_need_per_parcel * 100000)::BIGINT // nullif((average_ors_per_person_per_day * 100)::BIGINT, 0) + 5)
        // 10 / 100 AS analyst_workdays_per_parcel,
    if(ooc_review_year < 2024, 146, 251) AS workdays_in_year
FROM review_deadlines d
LEFT JOIN rights_per_parcel USING (category, county)
JOIN analyst_throughput USING (category)
