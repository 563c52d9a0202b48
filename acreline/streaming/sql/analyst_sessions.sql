WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY created_by_id ORDER BY created_at) AS gap
    FROM (SELECT DISTINCT right_id, tract_id, created_by_id, created_at FROM ownership_rights)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY created_by_id ORDER BY created_at) AS breaks
    FROM gaps
)
SELECT
    created_by_id,
    min(created_at) AS session_start,
    max(created_at) AS session_end,
    count(*) AS right_count,
    count(DISTINCT tract_id) AS tract_count
FROM numbered
GROUP BY created_by_id, breaks
