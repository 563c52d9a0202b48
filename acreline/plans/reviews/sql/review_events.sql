-- The dated events that each review counts back from.
WITH dated AS (FROM milestones WHERE rtrim(schedule_name, ' ') ILIKE 'production' AND start_date IS NOT NULL)
SELECT 'TIL' AS category, well_uid, start_date, dev_run, dev_run_start
FROM dated
WHERE lower(rtrim(milestone, ' ')) = 'first_sales'
UNION ALL
SELECT 'WBCO', well_uid, start_date, clearance_run, start_date
FROM dated
JOIN wells USING (well_uid)
WHERE lower(rtrim(milestone, ' ')) = 'horizontal_drilling' AND left(clearance_status, 1) NOT IN ('3', '4')
