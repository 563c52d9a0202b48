-- uses: combined_review_table, staff_taskforces
SELECT *, analyst_need / nullif(active_analysts, 0) AS workload_ratio
FROM (
    SELECT
        category,
        ooc_review_year,
        count(*) AS reviews,
        count(*) - count(analyst_need) AS unestimated,
        sum(coalesce(analyst_workdays_per_parcel, 0)) AS workdays,
        sum(coalesce(analyst_need, 0)) AS analyst_need,
        (SELECT count(*) FROM staff_taskforces WHERE active_status = 'Active' AND taskforce = category || ' Taskforce')
            AS active_analysts
    FROM combined_review_table
    GROUP BY category, ooc_review_year
)
