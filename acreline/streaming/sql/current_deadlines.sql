-- uses: review_deadlines
SELECT
    category, parcel_number, earliest_date, earliest_well, earliest_devrun, ooc_review_date,
    short_term_target_review_date
FROM review_deadlines
