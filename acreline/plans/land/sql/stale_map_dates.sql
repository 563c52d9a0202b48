WITH compared AS (
    SELECT
        *,
        (
            SELECT min(start_date)
            FROM milestones m
            WHERE m.well_uid = w.well_uid
                AND lower(rtrim(m.milestone, ' ')) = lower(w.milestone)
                AND rtrim(schedule_name, ' ') ILIKE 'production'
        ) AS scheduled_date
    FROM (
        SELECT well_uid, 'Horizontal_Drilling' AS milestone, map_drill_date AS map_date FROM wells
        UNION
        SELECT well_uid, 'First_Sales', map_sales_date FROM wells
    ) w
    WHERE well_uid IS NOT NULL
)
SELECT *, (scheduled_date - map_date)::INTEGER AS slip_days
FROM compared
WHERE map_date IS DISTINCT FROM scheduled_date
