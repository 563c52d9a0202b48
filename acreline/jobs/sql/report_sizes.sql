-- uses: title_budget, til_review, wbco_review, combined_review_table, analyst_productivity, fee_in_unit
SELECT 'title_budget' AS report, count(*) AS row_count, count(DISTINCT parcel_number) AS subjects FROM title_budget
UNION ALL SELECT 'til_review', count(*), count(DISTINCT parcel_number) FROM til_review
UNION ALL SELECT 'wbco_review', count(*), count(DISTINCT parcel_number) FROM wbco_review
UNION ALL SELECT 'combined_review_table', count(*), count(DISTINCT parcel_number) FROM combined_review_table
UNION ALL SELECT 'analyst_productivity', count(*), count(DISTINCT created_by_id) FROM analyst_productivity
UNION ALL SELECT 'fee_in_unit', count(*), count(DISTINCT gis_link) FROM fee_in_unit
