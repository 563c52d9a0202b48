-- uses: analyst_entries
WITH entries AS (SELECT *, date_trunc('month', created_at)::DATE AS month_start FROM analyst_entries),
calendar AS (
    SELECT
        taskforce,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM entries
    GROUP BY taskforce
),
months AS (
    SELECT
        taskforce,
        month_start,
        count(DISTINCT created_by_id) AS analysts,
        count(DISTINCT created_by_id || ' ' || created_at::DATE) AS analyst_days,
        count(created_at) AS rights_created
    FROM calendar
    LEFT JOIN entries USING (taskforce, month_start)
    GROUP BY taskforce, month_start
)
SELECT *, sum(rights_created) OVER recent / nullif(sum(analyst_days) OVER recent, 0) AS rate_3_months
FROM months
WINDOW recent AS (PARTITION BY taskforce ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING)
