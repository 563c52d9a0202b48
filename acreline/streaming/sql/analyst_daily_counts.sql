-- uses: analyst_entries
SELECT
    created_by_id,
    created_at::DATE AS work_date,
    taskforce,
    count(*) AS rights_created,
    min(created_at) AS first_at,
    max(created_at) AS last_at
FROM analyst_entries
GROUP BY ALL
